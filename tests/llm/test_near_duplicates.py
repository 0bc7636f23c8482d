"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from corpuslake.llm import set_tiles
from corpuslake.llm.minhash import LshBanding, shingle_sets, compute_signatures
from corpuslake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from corpuslake.operators.graphs import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    extra_columns_preserved,
    random_text,
)
from tests.support import collect_sorted


def plain_set(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_clusters(
    texts: list[str | None], threshold_pct: int, is_candidate=lambda i, j: True
) -> list[tuple]:
    shingles, labels = list(map(plain_set, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        similar = shingles[i] and 100 * len(
            shingles[i] & shingles[j]
        ) >= threshold_pct * len(shingles[i] | shingles[j])
        if similar and is_candidate(i, j):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicates(seed: int, size: int) -> list[str]:
    """Return shuffled texts derived from one another by a few edits, many close to the similarity threshold."""
    rng = random.Random(seed)
    texts = [random_text(150, seed)]
    while len(texts) < size:
        texts.append(
            replace_words(
                rng.choice(texts), rng.sample(range(150), rng.randint(0, 4)), len(texts)
            )
        )
    return rng.sample(texts, size)


@pytest.mark.parametrize("words", [8, 30, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(words):
    texts = [random_text(words, seed) for seed in range(150)]
    extended = [
        f"{text} {random_text(words // 3, -1 - seed)}"
        for seed, text in enumerate(texts)
    ]
    left_sigs, right_sigs = (
        compute_signatures(shingle_sets(pa.array(side), 5), 128)
        for side in (texts, extended)
    )
    similarity = np.mean(
        [
            len(plain_set(a) & plain_set(b)) / len(plain_set(b))
            for a, b in zip(texts, extended)
        ]
    )
    assert left_sigs.all() and (left_sigs == right_sigs).mean() == pytest.approx(
        similarity, abs=0.02
    )


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force_clustering(spark, percent):
    passage = random_text(60, 9)
    boundary_words = random_text(24, 10).split()
    texts = [
        *make_near_duplicates(1, 120),
        *make_near_duplicates(2, 30),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\twords\n",
        "É a",
        "é a",
    ]
    texts += [f"{passage} {random_text(seed % 30, seed)}" for seed in range(100, 160)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[: 4 + percent // 5]),
        random_text(50_000, 3),
        random_text(48_000, 3),
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), similarity=percent / 100
    )
    assert collect_sorted(groups_df) == reference_clusters(texts, percent)


def test_finds_links_within_bucket_that_star_edges_miss(spark, nothing_fits):
    texts = make_near_duplicates(3, 150)
    banding = LshBanding.for_similarity(0.85, 0.7)
    buckets = banding.sketch(5, pa.array(texts)).field("buckets").to_pylist()
    bucket_clusters = reference_clusters(
        texts, 85, lambda i, j: buckets[i] == buckets[j]
    )
    star_clusters = reference_clusters(
        texts, 85, lambda i, j: i == buckets.index(buckets[j])
    )
    assert banding.bands == 1 and bucket_clusters != star_clusters
    groups_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), similarity=0.85, miss_rate=0.7
    )
    labels = [row[2] for row in collect_sorted(groups_df)]
    true_labels = [row[2] for row in reference_clusters(texts, 85)]
    assert all(
        labels[doc_id] == labels[root_id] for doc_id, _, root_id, _ in bucket_clusters
    )
    assert all(
        true_labels[doc_id] == true_labels[root_id]
        for doc_id, root_id in enumerate(labels)
    )


def template_pages(count: int) -> list[str]:
    """Return 400-word pages that differ only in 20 slots with three possible values each, so no shingle is rare."""
    rng = random.Random(count)
    words = random_text(400, 1).split()
    return [
        " ".join(
            f"{word}{rng.randrange(3)}" if i % 20 == 10 else word
            for i, word in enumerate(words)
        )
        for _ in range(count)
    ]


def test_intersection_sizes_with_common_and_rare_shingles(monkeypatch):
    monkeypatch.setattr(set_tiles, "_CELLS_PER_PRODUCT", 10_000)
    texts = [
        *template_pages(40),
        *(random_text(30 + seed % 7, seed // 3) for seed in range(90)),
        "",
    ]
    sizes = set_tiles.intersection_sizes(
        *(shingle_sets(pa.array(side), 5) for side in (texts[::2], texts[1:]))
    )
    assert sizes.tolist() == [
        [len(plain_set(left) & plain_set(right)) for right in texts[1:]]
        for left in texts[::2]
    ]
    nonempty, empty = (
        shingle_sets(pa.array(side, pa.string()), 5) for side in (texts[:3], [])
    )
    assert (
        set_tiles.intersection_sizes(nonempty, empty).shape
        == set_tiles.intersection_sizes(empty, nonempty).T.shape
        == (3, 0)
    )


def test_template_pages_keep_all_links_and_are_shuffled_once_per_block(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(set_tiles, "_SETS_PER_BLOCK", 150)
    captured, original_visits = [], set_tiles._visits
    monkeypatch.setattr(
        set_tiles,
        "_visits",
        lambda *args: captured.append(original_visits(*args)) or captured[0],
    )
    texts = [*template_pages(500), *make_near_duplicates(5, 60)]
    shingles = pa.table(
        {
            "component": np.arange(len(texts)),
            "shingles": shingle_sets(pa.array(texts), 5).to_lists(),
        }
    )
    links = set_tiles.find_cross_component_links(
        spark.createDataFrame(shingles), Fraction(82, 100)
    )
    expected = [
        (doc_id, component)
        for doc_id, _, component, is_root in reference_clusters(texts, 82)
        if not is_root
    ]
    assert (
        300 < len(expected)
        and collect_sorted(connected_components(links).filter("vertex != component"))
        == expected
    )
    assert captured[0].count() <= 4 * len(texts) and links.count() <= 4 * len(texts)


def test_groups_near_duplicates_when_min_id_has_case_variants(spark):
    text = random_text(120, 1, ["ka", "lo", "mi", "ne"])
    documents = make_documents_df(
        spark, [(1, text), (1, text.upper()), (2, text), (3, replace_words(text, [60]))]
    )
    groups = sorted(
        (row.doc_id, row.component_id)
        for row in near_duplicate_groups(documents).collect()
    )
    assert groups == [(1, 1), (1, 1), (2, 1), (3, 1)]


def test_handles_duplicate_rows_and_null_ids(spark):
    text_a = random_text(40, 1)
    text_b = random_text(40, 2)
    rows = [
        (None, text_a),
        (None, text_a),
        (3, text_a),
        (3, text_a),
        (4, text_a),
        (4, text_b),
        (5, text_b),
        (6, None),
    ]
    documents = make_documents_df(spark, rows)
    groups = {
        (row.doc_id, row.component_id, row.kept)
        for row in near_duplicate_groups(documents).collect()
    }
    assert groups == {
        (None, None, True),
        (3, 3, True),
        (4, 3, False),
        (5, 3, False),
        (6, 6, True),
    }
    deduped_df = drop_near_duplicates(documents)
    assert [row[:2] for row in collect_sorted(deduped_df)] == [
        (None, text_a),
        (None, text_a),
        (3, text_a),
        (6, None),
    ]
    assert deduped_df.columns == documents.columns and extra_columns_preserved(
        deduped_df.collect()
    )
