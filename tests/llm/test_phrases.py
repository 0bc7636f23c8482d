"""Test quotient filters, phrase counts and collocations against in-memory reference counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from corpuslake.llm import jobs
from corpuslake.llm.phrase_counts import MemoryLimits, count_phrases
from corpuslake.llm.phrases import top_k_phrases, drop_nested_phrases, score_phrases
from corpuslake.llm.quotient_filter import (
    CountingFilter,
    FingerprintCounts,
    FingerprintCodec,
)
from corpuslake.plans.statements import load_sql
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_table, collect_sorted, run_sql, write_tables

WORDS = [
    "a",
    "B",
    "b",
    "É",
    "é",
    "new",
    "York",
    "￿",
    "\U0001f600",
    "no break",
    "x\x1cy",
    "long" * 30,
]
SEPARATORS = [" "] * 25 + ["\t", "  ", *".,;:!?\n\v\f\r", ". "]
COUNTS_SCHEMA = "group string, words array<string>, occurrences bigint, total bigint"


def random_phrase_text(count, seed):
    rng = random.Random(seed)
    words = rng.choices(WORDS, [1 / rank for rank in range(1, len(WORDS) + 1)], k=count)
    return "".join(
        word + separator
        for word, separator in zip(words, rng.choices(SEPARATORS, k=count))
    ).rstrip(" ")


def reference_counts(rows, min_count, max_words=4):
    counts, totals = Counter(), Counter()
    for group, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            totals[group] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (group, phrase)
                    for phrase in zip(*(words[offset:] for offset in range(length)))
                )
    return {key: count for key, count in counts.items() if count >= min_count}, totals


def reference_collocations(rows, min_count, k):
    counts, totals = reference_counts(rows, min_count)
    for lang in totals:
        freqs, candidates = {
            words: freq for (group, words), freq in counts.items() if group == lang
        }, []
        padded = {words: f" {' '.join(words)} " for words in freqs}
        for words, freq in freqs.items():
            if len(words) == 1 or any(
                other != words
                and 5 * freqs[other] >= 4 * freq
                and padded[words] in padded[other]
                for other in freqs
            ):
                continue
            split_freqs = [
                (freqs[words[:i]], freqs[words[i:]]) for i in range(1, len(words))
            ]
            score, _, left, right = min(
                (2_000_000 * freq // sum(pair), i, *pair)
                for i, pair in enumerate(split_freqs)
            )
            candidates.append((-score, -freq, " ".join(words).encode(), left, right))
        for rank, (score, freq, phrase, left, right) in enumerate(
            sorted(candidates)[:k], 1
        ):
            yield lang, rank, phrase.decode(), -freq, left, right, totals[lang], -score


@pytest.mark.parametrize(
    "length, id_bits", [(2, 1), (2, 7), (4, 16), (4, 18), (4, 22), (3, 40), (7, 31)]
)
def test_merged_filters_preserve_all_keys_and_counts(length, id_bits):
    rng = np.random.default_rng(id_bits)
    codec = FingerprintCodec(length, id_bits)
    key_pool = rng.integers(1 << id_bits, size=(3000, length))
    shards = [key_pool[rng.zipf(1.2, size) % len(key_pool)] for size in (1, 70, 9000)]
    filters = [
        CountingFilter.of(
            FingerprintCounts.of(codec.widths, codec.fingerprints(keys.T))
        )
        for keys in shards
    ]
    merged = FingerprintCounts.merged(filters)
    actual = dict(
        zip(
            map(tuple, codec.keys(merged.fingerprints).tolist()),
            merged.counts.tolist(),
            strict=True,
        )
    )
    assert actual == Counter(map(tuple, np.vstack(shards).tolist())) and len(
        actual
    ) == len(merged.counts)


def test_codec_is_bijective_and_distributes_similar_keys_uniformly():
    codec = FingerprintCodec(2, 5)
    assert sorted(codec.fingerprints(np.divmod(np.arange(1024), 32))[0]) == list(
        range(1024)
    )
    wide_codec = FingerprintCodec(4, 20)
    ones = np.ones(64_000, np.int64)
    high_bits = (
        wide_codec.fingerprints([ones, ones, ones, np.arange(64_000)])[0]
        >> wide_codec.widths[0] - 6
    )
    assert np.bincount(high_bits.astype(int)) == pytest.approx(1000, abs=150)


def test_fingerprints_differing_only_in_later_limb_are_not_merged():
    large_count = 1 << 61
    entries = FingerprintCounts.of(
        [8, 8],
        np.array([[5, 5, 5, 2], [1, 9, 1, 9]], np.uint64),
        np.array([large_count, 1, large_count, 300]),
    )
    actual = CountingFilter.of(entries).entries()
    assert actual.fingerprints.tolist() == [
        [2, 5, 5],
        [9, 1, 9],
    ] and actual.counts.tolist() == [300, 2 * large_count, 1]


def test_filter_is_smaller_than_packed_keys():
    codec = FingerprintCodec(2, 16)
    ids = np.random.default_rng(0).integers(1 << 16, size=(2, 100_000))
    counting_filter = CountingFilter.of(
        FingerprintCounts.of(codec.widths, codec.fingerprints(ids))
    )
    assert (
        sum(
            len(value)
            for value in vars(counting_filter).values()
            if isinstance(value, bytes)
        )
        < 2.5 * 100_000
    )


@pytest.mark.parametrize(
    "limits, max_words",
    [
        (MemoryLimits(), 4),
        (MemoryLimits(broadcast_words=7, slots=300, fan_bits=2), 4),
        (MemoryLimits(broadcast_words=0, slots=900), 13),
    ],
)
def test_counts_are_exact_regardless_of_memory_limits(spark, limits, max_words):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_phrase_text(150, seed) for seed in range(60)),
        "la " * 2000,
        *["a third of all rows"] * 40,
    ]
    documents = make_documents_df(spark, enumerate(texts)).withColumn(
        "entry", expr("array('x y', 'x', NULL)[doc_id % 3]")
    )
    counts, totals = reference_counts(
        [(("x y", "x", "")[i % 3], text) for i, text in enumerate(texts)], 3, max_words
    )
    result = count_phrases(
        documents, min_count=3, max_words=max_words, group="entry", limits=limits
    )
    assert collect_sorted(result) == sorted(
        (group, list(words), n, totals[group]) for (group, words), n in counts.items()
    )


def test_counts_phrases_across_window_boundaries_in_long_text(spark, nothing_fits):
    texts = [
        "one two three four five " * 150_000,
        "y" * 600_000 + " one two",
        f"{'z' * 100} one. " * 30,
    ]
    counts, _ = reference_counts([("", text) for text in texts], 30)
    rows = count_phrases(make_documents_df(spark, enumerate(texts))).collect()
    assert {(row.group, tuple(row.words)): row.occurrences for row in rows} == counts


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    base = 1 << 62
    freqs = {
        "a": base + 2,
        "b": base + 7,
        "c": base + 4,
        "a b": base + 1,
        "b c": base,
        "a b c": base,
    }
    counts_df = spark.createDataFrame(
        [("", phrase.split(), n, base) for phrase, n in freqs.items()], COUNTS_SCHEMA
    )
    result = top_k_phrases(score_phrases(counts_df, counts_df), 2).select(
        "rank", "phrase", "cut", "left", "right", "score"
    )
    assert collect_sorted(result) == [
        (1, "a b", 1, base + 2, base + 7, 999_999),
        (2, "a b c", 1, base + 2, base, 999_999),
    ]
    assert [row.words for row in drop_nested_phrases(counts_df).collect()] == [
        ["a", "b", "c"]
    ]


def test_dropped_phrase_still_suppresses_its_subphrases(spark):
    freqs = {"a b": 100, "b c": 101, "a b c": 80, "a b c d": 64}
    counts_df = spark.createDataFrame(
        [("", phrase.split(), n, 999) for phrase, n in freqs.items()], COUNTS_SCHEMA
    )
    assert sorted(
        " ".join(row.words) for row in drop_nested_phrases(counts_df).collect()
    ) == ["a b c d", "b c"]


def test_job_handles_edge_case_rows(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_phrase_text(400, seed) for seed in range(90)),
        *["Twice upon a time: tie one, tie two"] * 120,
    ]
    langs = ("en", "und", None)
    rows = [
        {"doc_id": i % 50 or None, "text": text, "lang": langs[i % 3]}
        for i, text in enumerate(texts)
    ]
    input_dir = write_tables(tmp_path, documents=rows)
    expected = reference_collocations(
        [(row["lang"] or "und", row["text"]) for row in rows], 30, 70
    )
    assert collect_sorted(jobs.phrase_collocations(spark, input_dir, k=70)) == sorted(
        expected
    )


@pytest.mark.parametrize("tables", ["data_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    actual = jobs.phrase_collocations(spark, input_dir).toArrow()
    assert_same_table(actual, run_sql(load_sql(jobs.phrase_collocations), input_dir))
