"""Tests for aligning two tokenizers, compared with the tokenizer libraries and a byte-range reference."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpuslake.llm import jobs, token_alignment
from corpuslake.llm.token_alignment import TokenAligner
from corpuslake.llm.tokenizer_pair import TokenizerPair
from corpuslake.runtime import materialize_as_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    extra_columns_preserved,
    random_text,
)
from tests.support import read_pandas, collect_sorted, write_tables

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "᠎",
    "a",
    "the",
    "'s",
    "é",
    "漢",
    "\U0001f600",
    "1",
    ".",
    "<s>",
]


@pytest.fixture(scope="module")
def pair(spark):
    return TokenizerPair.load(
        spark, jobs.tokenizer_path(jobs.BPE_FILE), jobs.tokenizer_path(jobs.PIECE_FILE)
    )


@pytest.fixture(scope="module")
def plain_tokens():
    """Return a function that encodes a whole text with both libraries, as (token ID, byte length) lists for A and B."""
    tokenizer_a = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.BPE_FILE)
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_FILE)
    )
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            map(tokenizer_b.id_to_piece, range(len(tokenizer_b)))
        )
    ]

    def tokenize(text):
        b_ids = tokenizer_b.encode(text or "")
        if (
            not text
            or b"".join(pieces[token_id] for token_id in b_ids) != f" {text}".encode()
        ):
            return [], []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        return list(zip(encoded.ids, map(len, encoded.tokens))), [
            (token_id, len(pieces[token_id])) for token_id in b_ids
        ]

    return tokenize


def reference_alignment(a_tokens, b_tokens):
    """Return the shared boundaries, overlap links and serialized groups for two (token ID, byte length) lists."""
    index_by_end = [
        {end: i for i, end in enumerate(accumulate(size for _, size in tokens), 1)}
        for tokens in (a_tokens, b_tokens)
    ]
    boundaries = [
        (index_by_end[0][end], index_by_end[1][end])
        for end in sorted(index_by_end[0].keys() & index_by_end[1].keys())
    ]
    byte_to_token = (
        [i for i, (_, size) in enumerate(tokens) for _ in range(size)]
        for tokens in (a_tokens, b_tokens)
    )
    groups = (
        "|".join(
            ",".join(str(token_id) for token_id, _ in tokens[start:end])
            for tokens, start, end in zip((a_tokens, b_tokens), *bounds)
        )
        for bounds in pairwise([(0, 0), *boundaries])
    )
    return boundaries, sorted(set(zip(*byte_to_token))), ";".join(groups)


def reference_report(rows, tokenize):
    tokens = [tokenize(text) for _, text in rows]
    alignments = [reference_alignment(*doc_tokens) for doc_tokens in tokens]
    id_pairs = [
        [(a[i][0], b[j][0]) for i, j in links]
        for (a, b), (_, links, _) in zip(tokens, alignments)
    ]
    counts = Counter(id_pair for doc_pairs in id_pairs for id_pair in set(doc_pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    report = Counter()
    for (doc_id, _), (a, b), (boundaries, links, groups), doc_pairs in zip(
        rows, tokens, alignments, id_pairs
    ):
        support = sum(
            counts[id_pair] == max_counts[id_pair[0]] for id_pair in doc_pairs
        ), sum(map(counts.get, doc_pairs))
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        report[
            doc_id, len(a), len(b), len(boundaries), len(links), *support, digest
        ] += 1
    return report


def test_ids_and_alignments_match_reference_on_edge_case_and_long_texts(
    spark, pair, plain_tokens
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(1500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "<0x0A> <unk></s>",
        "fine until ▁ here",
        random_text(120_000, 1),
    ]
    rows = (
        TokenAligner(*pair.token_lengths)
        .align(pair.encode(make_documents_df(spark, enumerate(texts))))
        .collect()
    )
    assert len(rows) == len(texts) and extra_columns_preserved(rows)
    for row in rows:
        a, b = plain_tokens(row.text)
        assert (row.a_ids, row.b_ids) == (
            [token_id for token_id, _ in a],
            [token_id for token_id, _ in b],
        ), row.text
        actual = (
            list(zip(row.a_cuts, row.b_cuts)),
            list(zip(row.a_links, row.b_links)),
            row.groups,
        )
        assert actual == reference_alignment(a, b), row.text


def test_aligns_staggered_token_boundaries():
    aligner = TokenAligner(np.array([1, 2, 3]), np.array([1, 2, 3]))
    alignment = aligner.alignment(
        pa.array([[1, 1, 1, 2], None, [0]]), pa.array([[0, 1, 2, 0, 1], [], [0]])
    )
    ((a_indices, b_indices),) = alignment.links()
    assert list(zip(a_indices, b_indices)) == [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 2),
        (3, 3),
        (3, 4),
        (4, 5),
    ]
    assert alignment.written(3).to_pylist() == ["1,1,1|0,1,2;2|0,1", "", "0|0"]
    with pytest.raises(ValueError, match="same bytes"):
        aligner.alignment(pa.array([[0], [1]]), pa.array([[1], [0]]))


def test_id_pairs_are_deduplicated_per_text_across_chunks(monkeypatch):
    monkeypatch.setattr(token_alignment, "_GROUPS_AT_ONCE", 3)
    monkeypatch.setattr(token_alignment, "_ENDS_PER_DICTIONARY", 5)
    aligner = TokenAligner(np.array([2]), np.array([1, 2]))
    id_pairs, link_counts = aligner.alignment(
        pa.array([[0] * 10, [0] * 2]), pa.array([[0, 0, 1] * 5, [1, 1]])
    ).id_pairs()
    assert [list(doc_pairs) for doc_pairs in id_pairs] == [[0, 1], [1]] and list(
        link_counts
    ) == [10, 5, 2]


def test_serialized_groups_are_independent_of_chunk_size(monkeypatch):
    aligner = TokenAligner(np.array([2]), np.array([1, 2]))
    repeats = [0, 3, 0, 0, 1, 2, 0]
    alignment = aligner.alignment(
        pa.array([[0, 0] * n for n in repeats]),
        pa.array([[0, 0, 1] * n for n in repeats]),
    )
    for chunk_size in range(1, 14):
        monkeypatch.setattr(token_alignment, "_GROUPS_AT_ONCE", chunk_size)
        assert alignment.written(2).to_pylist() == [
            ";".join(["0|0,0;0|1"] * n) for n in repeats
        ]


def test_link_support_is_independent_of_broadcast_limit(spark, pair):
    documents_df = make_documents_df(
        spark, enumerate([None, *(random_text(40, seed) for seed in range(60))])
    )
    tokens_df = materialize_as_table(pair.encode(documents_df))
    aligner = TokenAligner(*pair.token_lengths)
    counts_df = materialize_as_table(aligner.link_counts(tokens_df))
    no_broadcast, partial_broadcast, full_broadcast = (
        collect_sorted(
            aligner.link_support(tokens_df, counts_df, "doc_id", broadcast_pairs=limit)
        )
        for limit in (0, 100, 10**6)
    )
    assert (
        counts_df.count() > 200
        and no_broadcast == partial_broadcast == full_broadcast
        and full_broadcast[0] == (0, 0, 0)
        and len(full_broadcast) == 61
    )


def test_job_matches_reference_on_edge_case_and_duplicate_rows(
    spark, tmp_path, plain_tokens
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "twice told")] * 2,
        (50, "told once"),
        (None, "told"),
        (None, None),
    ]
    data_dir = write_tables(
        tmp_path, documents=[{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    assert Counter(
        collect_sorted(jobs.tokenizer_alignment(spark, data_dir))
    ) == reference_report(rows, plain_tokens)


def test_job_matches_reference_on_sample_corpus(spark, small_dir, plain_tokens):
    documents_pdf = read_pandas(small_dir, "documents")
    expected = reference_report(
        list(zip(documents_pdf.doc_id, documents_pdf.text)), plain_tokens
    )
    assert (
        Counter(collect_sorted(jobs.tokenizer_alignment(spark, small_dir))) == expected
    )


def test_empty_table(spark, empty_dir):
    assert jobs.tokenizer_alignment(spark, empty_dir).isEmpty()
