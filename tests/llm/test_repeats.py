"""Tests for substring deduplication, compared with a sliding-window reference implementation."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from corpuslake.llm import jobs
from corpuslake.llm.repeats import remove_repeats
from corpuslake.llm.suffix_sort import Suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    extra_columns_preserved,
    random_text,
)
from tests.support import read_pandas


def reference_remove_repeats(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(content[start : start + window])
        deduplicated = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results[doc_id] = deduplicated, [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ]
    return results


def to_removal_result(row) -> tuple[bytes, list[tuple[int, int]]]:
    return bytes(row.kept), [tuple(span) for span in row.removed]


def assert_suffixes_sorted(
    content: bytes, starts: list[int], lengths: list[int], group_offsets: list[int]
) -> None:
    suffixes = [
        content[start : start + length] for start, length in zip(starts, lengths)
    ]
    data = np.frombuffer(content, np.uint8)
    order, lcp = Suffixes(data, np.array(starts), np.array(lengths)).sort(
        np.array(group_offsets)
    )
    for group_start, group_end in zip(group_offsets, group_offsets[1:]):
        assert order[group_start:group_end].tolist() == sorted(
            range(group_start, group_end), key=suffixes.__getitem__
        )
        assert lcp[group_start] == -1
        for i in range(group_start + 1, group_end):
            prev = suffixes[order[i - 1]]
            curr = suffixes[order[i]]
            lcp_len = lcp[i]
            assert prev[:lcp_len] == curr[:lcp_len] and (
                lcp_len == len(prev) or prev[lcp_len] != curr[lcp_len]
            )


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0\1\xff"])
def test_suffix_arrays_match_naive_sort(alphabet):
    content = bytes(random.Random(1).choices(alphabet, k=333))
    assert_suffixes_sorted(
        content,
        list(range(333)),
        [min(333 - start, 70) for start in range(333)],
        [0, 1, 3, 40, 333],
    )


def test_suffix_sort_handles_hash_collision():
    # A Thue-Morse string and its complement have the same polynomial hash modulo 2 ** 64, for any odd base.
    thue_morse = bytes(97 + i.bit_count() % 2 for i in range(2048))
    content = (
        thue_morse.translate(bytes.maketrans(b"ab", b"ba")) + b"1" + thue_morse + b"2"
    )
    suffixes = Suffixes(
        np.frombuffer(content, np.uint8), np.array([0, 2049]), np.array([2049, 2049])
    )
    assert suffixes.hashed_extension(np.array([0]), np.array([1])) == 2048
    assert_suffixes_sorted(content, [0, 2049], [2049, 2049], [0, 2])


@pytest.mark.parametrize("frequent_from", [2, 4096])
def test_matches_reference_on_duplicates_and_edge_cases(spark, frequent_from):
    base = random_text(400, 1)
    passage = random_text(60, 2)
    line = random_text(7, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        replace_words(base, range(5, 400, 23)),
        base[:99],
        base[:100],
        passage * 3,
    ]
    texts += [
        f"{random_text(20, seed)} {line} {random_text(9, seed % 4)} {passage[: 8 * seed]}"
        for seed in range(10, 70)
    ]
    texts += [random_text(60_000, 4) + passage, "0123456789" * 5000]
    texts_by_id = dict(
        zip(random.Random(2).sample(range(-50, 1 << 40), len(texts)), texts)
    )
    rows = remove_repeats(
        make_documents_df(spark, texts_by_id.items()), frequent_from=frequent_from
    ).collect()
    assert {
        row.doc_id: to_removal_result(row) for row in rows
    } == reference_remove_repeats(texts_by_id, 100)
    assert (
        extra_columns_preserved(rows)
        and {row.doc_id: row.text for row in rows} == texts_by_id
    )


@pytest.mark.parametrize(
    ("window", "frequent_from"), [(1, 50), (3, 50), (18, 50), (18, 1 << 30)]
)
def test_matches_reference_on_random_two_letter_alphabet_texts(
    spark, window, frequent_from
):
    rng = random.Random(window)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randint(0, 9000)))
        for doc_id in range(60)
    }
    rows = remove_repeats(
        make_documents_df(spark, texts.items()),
        window=window,
        frequent_from=frequent_from,
    ).collect()
    assert {
        row.doc_id: to_removal_result(row) for row in rows
    } == reference_remove_repeats(texts, window)


def test_handles_duplicate_rows_and_null_ids(spark):
    text = random_text(50, 5)
    documents_df = make_documents_df(
        spark, [(None, text), (1, text), (1, text), (2, text), (2, text), (2, "other")]
    )
    rows = remove_repeats(documents_df.withColumnRenamed("label", "kept")).collect()
    actual = sorted((row.doc_id or 0, bytes(row.kept).decode()) for row in rows)
    assert actual == [(0, text), (1, text), (1, text), (2, ""), (2, ""), (2, "other")]


def test_whole_characters_preserves_valid_utf8(spark):
    # é and ĩ end in the same byte; è and ê begin with the same byte.
    documents_df = make_documents_df(spark, [(1, "é0123456789è"), (2, "ĩ0123456789ê")])
    byte_level_row, char_level_row = (
        remove_repeats(documents_df, window=8, whole_characters=whole_characters)
        .where("doc_id = 2")
        .first()
        for whole_characters in (False, True)
    )
    assert to_removal_result(byte_level_row) == (b"\xc4\xaa", [(1, 13)])
    assert to_removal_result(char_level_row) == ("ĩê".encode(), [(2, 12)])


def test_job_matches_reference(spark, small_dir):
    documents_pdf = read_pandas(small_dir, "documents")
    texts = dict(zip(documents_pdf.doc_id, documents_pdf.text))
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (deduplicated, spans) in reference_remove_repeats(
            texts, 100
        ).items()
    ]
    assert (
        sorted(map(tuple, jobs.repeated_strings(spark, small_dir).collect()))
        == expected
    )
