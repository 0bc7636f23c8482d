"""Test benchmark decontamination against a reference alignment. All items and texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from corpuslake.llm import jobs
from corpuslake.llm.alignment import align
from corpuslake.llm.decontamination import flag_contamination, wordless_items
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    extra_columns_preserved,
    random_text,
)
from tests.support import read_pandas


def reference_match_score(pattern: list, passage: list) -> int:
    best_score, row = 0, [0] * (len(passage) + 1)
    for word in pattern:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").selectExpr(
        "*", "0 AS words", "0 AS part"
    )


def test_alignment_matches_reference_implementation():
    rng = random.Random(1)
    patterns = [rng.choices(range(4), k=rng.randint(0, 15)) for _ in range(300)]
    passages = [rng.choices(range(4), k=rng.randint(0, 50)) for _ in range(300)]
    for pattern, passage, result in zip(
        patterns, passages, align(pa.array(patterns), pa.array(passages)).to_pylist()
    ):
        aligned = passage[result["start"] : result["end"]]
        assert (
            result["points"]
            == reference_match_score(pattern, passage)
            == reference_match_score(pattern, aligned)
        )


def test_scores_match_brute_force_alignment(spark, either_size):
    rng = random.Random(2)
    items = [random_text(length, length) for length in (14, 30, 60)]
    texts = []
    for seed in range(100, 190):
        words = items[seed % 3].split()
        for _ in range(rng.randint(0, len(words) // 2)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["other"] * rng.randint(
                0, 1
            )
        prefix = random_text(rng.randint(0, 150), seed)
        suffix = random_text(rng.randint(0, 40), seed + 1000)
        texts.append(" ".join([prefix, *words, suffix]))
    benchmark = make_benchmark_df(spark, list(enumerate(items)))
    rows = flag_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark, min_score=0.7
    ).collect()
    assert 30 < sum(row.contaminated for row in rows) < 90
    for row in rows:
        score = max(
            reference_match_score(item.split(), row.text.split())
            / (2 * len(item.split()))
            for item in items
        )
        assert (row.contaminated, row.score) == (
            (True, pytest.approx(score)) if score >= 0.7 else (False, None)
        )


@pytest.mark.parametrize("min_score", [0.15, 0.3, 0.5])
def test_scores_of_heavily_edited_copies_match_brute_force_alignment(spark, min_score):
    rng, copies = random.Random(3), []
    items = [
        *(random_text(length, length).split() for length in (6, 14, 30)),
        rng.choices("abc", k=20),
    ]
    for words in items:
        for stride in (1, 2, 3):
            for num_kept, num_inserted in ((0, 0), (0, 1), (1, 1), (1, 2)):
                edits = ([word] * num_kept + ["other"] * num_inserted for word in words)
                fragments = [
                    edit if (i + 1) % stride == 0 else [words[i]]
                    for i, edit in enumerate(edits)
                ]
                copies.append(sum(fragments, []))
        for _ in range(40):
            edit_options = ([[word], [], ["other"], [word, "other"]] for word in words)
            copies.append(
                sum(
                    (rng.choices(options, [6, 1, 1, 2])[0] for options in edit_options),
                    [],
                )
            )
    texts = [
        " ".join([random_text(rng.randint(0, 130), seed), *copy])
        for seed, copy in enumerate(copies, 100)
    ]
    benchmark = make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    rows = flag_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark, min_score=min_score
    ).collect()
    assert 50 < sum(row.contaminated for row in rows) < len(rows) == len(texts)
    for row in rows:
        score = max(
            reference_match_score(words, row.text.split()) / (2 * len(words))
            for words in items
        )
        assert (row.contaminated, row.score) == (
            (True, pytest.approx(score)) if score >= min_score else (False, None)
        )


@pytest.mark.parametrize("copies", [21, 1000])
def test_detects_edited_copy_regardless_of_document_frequency(spark, copies):
    item = random_text(30, 1)
    texts = [
        f"{random_text(20, 100 + i)} {replace_words(item, range(3, 30, 4))}"
        for i in range(copies)
    ]
    rows = flag_contamination(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, item)]),
    ).collect()
    assert [(row.item_id, row.score) for row in rows] == [(1, 0.65)] * copies


def test_handles_edge_case_rows_long_items_and_widespread_contamination(spark):
    item = random_text(30, 1)
    long_item = random_text(420, 2)
    null_id_item = random_text(20, 3)
    uppercase_item = item.upper().replace("SS", "ß")
    items = [
        (5, item),
        (5, item),
        (2, uppercase_item),
        (6, long_item),
        (None, null_id_item),
        (7, None),
        (8, "?!"),
    ]
    expected = {
        1001: (f"{random_text(40_000, 4)} {item.replace(' ', ', ')}!", 2),
        1002: (" ".join(long_item.split()[200:290]), 6),
        1003: (null_id_item, None),
        1004: (replace_words(item, range(3, 30, 4)), 2),
        None: (item, 2),
    }
    expected |= {
        seed: (f"{random_text(30, seed)} {item}", 2) for seed in range(100, 200)
    }
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, " ".join(item.split()[:10])),
        (51, " ".join(reversed(item.split()))),
    ]
    documents = make_documents_df(
        spark,
        [
            *clean,
            *((doc_id, text) for doc_id, (text, _) in expected.items()),
            (None, item),
        ],
    )
    rows = flag_contamination(
        documents.selectExpr("*", "'x' AS score"), make_benchmark_df(spark, items)
    ).collect()
    assert len(rows) == documents.count() and extra_columns_preserved(rows)
    assert {
        row.doc_id: (row.text, row.item_id) for row in rows if row.contaminated
    } == expected
    assert [
        (row.score, row.first_word, row.last_word) for row in rows if row.doc_id == 1001
    ] == [(1.0, 40_001, 40_030)]
    assert (
        flag_contamination(documents, make_benchmark_df(spark, []))
        .where("contaminated")
        .isEmpty()
    )


def test_detects_short_and_cjk_items_and_skips_only_items_without_words(spark):
    cjk_item = "小明有五个苹果，吃了两个，还剩几个？"
    items = [
        "Who wrote the silver lantern?",
        cjk_item,
        "seven herons stood in the shallow ford",
        "zq81x",
        None,
        " ?! ",
    ]
    expected = {
        "A quiz asks: who wrote The Silver Lantern, and when": (0, 1.0),
        "who wrote the golden lantern": (None, None),
        f"练习题三{cjk_item}答案见下页": (1, 1.0),
        "第2题小明有六个苹果吃了两个还剩几个abc": (1, 0.9),
        "so seven herons slept in the shallow ford again": (2, 11 / 14),
        "the code is ZQ81X.": (3, 1.0),
        "zq81xy 苹果": (None, None),
    }
    benchmark = make_benchmark_df(spark, list(enumerate(items)))
    rows = flag_contamination(
        make_documents_df(spark, enumerate(expected)), benchmark
    ).collect()
    assert {row.text: (row.item_id, row.score) for row in rows} == expected
    assert sorted(row.item_id for row in wordless_items(benchmark).collect()) == [4, 5]


def test_item_score_distinguishes_partial_from_full_match_of_long_item(spark):
    item = random_text(1000, 1).split()
    short_item = random_text(20, 2)
    texts = [
        item,
        item[:500],
        item[300:400],
        [*item[300:400], short_item],
        [replace_words(" ".join(item), range(5, 1000, 10))],
    ]
    documents = make_documents_df(
        spark, enumerate(f"{random_text(80, 3)} {' '.join(words)}" for words in texts)
    )
    result = flag_contamination(
        documents, make_benchmark_df(spark, [(1, " ".join(item)), (2, short_item)])
    ).toPandas()
    result = result.sort_values("doc_id")
    assert list(result.item_id) == [1, 1, 1, 2, 1] and list(result.score) == [
        1,
        1,
        1,
        1,
        0.85,
    ]
    assert list(result.item_score) == pytest.approx([1, 0.5, 0.1, 1, 0.85], abs=0.01)


def test_job_flags_verbatim_items_but_not_unrelated_texts(spark, data_dir):
    def extract_trigrams(text: str | None) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(words, words[1:], words[2:]))

    items = list(map(extract_trigrams, read_pandas(data_dir, "benchmark").text))
    documents = read_pandas(data_dir, "documents")
    doc_trigrams = zip(documents.doc_id, map(extract_trigrams, documents.text))
    overlaps = {
        doc_id: max(len(trigrams & item) / len(item) for item in items)
        for doc_id, trigrams in doc_trigrams
    }
    flagged = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, data_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        set()
        < {doc_id for doc_id, overlap in overlaps.items() if overlap > 0.8}
        <= flagged
    )
    assert min(overlaps[doc_id] for doc_id in flagged) > 0.2
