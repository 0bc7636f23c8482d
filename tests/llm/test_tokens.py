"""Tests for BPE encoding and unigram token counts, compared with the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from corpuslake.llm import jobs
from corpuslake.llm.bpe import BpeTokenizer, encode_texts
from corpuslake.llm.merges import MergeTable
from corpuslake.llm.ragged import Ragged
from corpuslake.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from corpuslake.llm.transducer import Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    extra_columns_preserved,
    random_text,
)
from tests.support import read_pandas

FRAGMENTS = [
    *"ab '''  \n\t.1é漢\u00a0\u2003",
    "s",
    "t",
    "re",
    "ve",
    "m",
    "ll",
    "d",
    "the",
    "<|endoftext|>",
    "<|",
    "😀",
]


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def random_fragment_texts(
    count: int, fragments=FRAGMENTS, max_fragments: int = 14
) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def library_ids(texts: list[str | None]) -> list[list[int]]:
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(jobs.BPE_FILE)))
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.fixture(scope="module")
def merges() -> MergeTable:
    return MergeTable.from_json(tokenizer_file(jobs.BPE_FILE).read_bytes())


def library_counts(texts: list[str | None]) -> list[int]:
    processor = SentencePieceProcessor(model_file=str(tokenizer_file(jobs.PIECE_FILE)))
    reference_model = models.Unigram(
        [
            (processor.id_to_piece(n), processor.get_score(n))
            for n in range(len(processor))
        ],
        0,
        True,
    )
    return [
        len(reference_model.tokenize(processor.normalize(text or ""))) for text in texts
    ]


def test_token_ids_match_library_on_edge_case_texts(merges):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x32000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_fragment_texts(6000),
        *random_fragment_texts(300, "aeinrst", 120),
        *(f"a{c}1{c} {c}'s" for c in characters),
    ]
    lexicon = Transducer.compile({b"<|endoftext|>": (50256,), b" the": (262,)})
    assert encode_texts(merges, lexicon, pa.array(texts)).to_pylist() == library_ids(
        texts
    )


def test_decoding_matches_library_on_arbitrary_ids(merges):
    rng = random.Random(3)
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(jobs.BPE_FILE)))
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(51000)]) for _ in range(9)]
        for _ in range(2000)
    ]
    assert merges.decode(
        pa.array(id_lists)
    ).to_pylist() == reference_tokenizer.decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert merges.decode(pa.array([None, [], [64, None, -1, 65]])).to_pylist() == [
        "",
        "",
        "ab",
    ]


def test_transducer_shares_suffixes_and_supports_memory_mapping(tmp_path):
    suffixes = {b"": (), b"s": (7,), b"ing": (8, 9)}
    lexicon = {
        stem + suffix: (n, *ids)
        for n, stem in enumerate([b"talk", b"walk"])
        for suffix, ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(lexicon).to_bytes())
    transducer = Transducer.memory_mapped(str(tmp_path / "lexicon"))
    # Expect one start state, four for -alk, two within -ing, and one final state shared by all suffixed words.
    assert transducer.states == 8 and not transducer.arcs.flags.writeable
    ids, in_lexicon = transducer.look_up(
        Ragged.of_bytes(
            pa.array([*lexicon, b"", b"tal", b"talkin", b"walkings", b"\xff"])
        )
    )
    assert in_lexicon.tolist() == [True] * 6 + [False] * 5
    assert [tuple(token_ids) for token_ids in ids.take(np.arange(6))] == list(
        lexicon.values()
    )
    assert (
        not Transducer.compile({}).look_up(Ragged.of_bytes(pa.array([b"a"])))[1].any()
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable.from_json(tokenizer_file("word_bpe_49k.json").read_bytes())


@pytest.mark.parametrize("lexicon_words", [0, 500])
def test_corpus_round_trip_with_edge_case_rows(spark, lexicon_words):
    documents_df = make_documents_df(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, random_text(80_000, 1)]),
            (None, "no id"),
            (4, "a"),
            (4, "a"),
        ],
    )
    tokenizer = BpeTokenizer.compile(
        documents_df, jobs.tokenizer_path(jobs.BPE_FILE), lexicon_words=lexicon_words
    )
    rows = tokenizer.decode(
        tokenizer.encode(documents_df.selectExpr("*", "0 AS token_ids", "0 AS decoded"))
    ).collect()
    assert len(rows) == documents_df.count() and extra_columns_preserved(rows)
    assert [row.token_ids for row in rows] == library_ids([row.text for row in rows])
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]


def test_bpe_job_digests_match_library(spark, small_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    documents_pdf = read_pandas(small_dir, "documents")
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text or ""))
        for doc_id, text, ids in zip(
            documents_pdf.doc_id,
            documents_pdf.text,
            library_ids(list(documents_pdf.text)),
        )
    ]
    assert sorted(
        map(tuple, jobs.bpe_round_trip(spark, small_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(6))
def test_token_counts_match_library_on_ties_and_unknown_characters(seed, byte_fallback):
    rng = random.Random(seed)
    # Length-based scores make most segmentations tie. There is no single-character piece for c or é.
    multi_char_pieces = (
        "".join(rng.choices("ab▁cé", [4, 4, 1, 1, 1], k=rng.randint(2, 4)))
        for _ in range(25)
    )
    pieces = {"▁", "a", "b", *multi_char_pieces}
    scores = {
        piece: -float(len(piece) + (rng.random() < 0.2)) for piece in sorted(pieces)
    }
    fallback_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    reference_model = models.Unigram(
        [("<unk>", 0.0), *scores.items(), *fallback_pieces], 0, byte_fallback
    )
    texts = [text for text in random_fragment_texts(1500, "aaabbb cé", 25) if text]
    expected = [
        len(reference_model.tokenize("▁" + text.replace(" ", "▁"))) for text in texts
    ]
    assert (
        PieceCounter(UnigramVocabulary(scores, byte_fallback))(
            pa.array(texts)
        ).to_pylist()
        == expected
    )


def test_token_counts_match_library_on_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *random_fragment_texts(500), random_text(80_000, 1)]
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(jobs.PIECE_FILE).read_bytes()
    )
    documents_df = make_documents_df(
        spark, [*enumerate(texts), (None, "no id"), (4, "a")]
    ).selectExpr("*", "'' AS n_tokens")
    rows = count_tokens(documents_df, vocabulary).collect()
    assert len(rows) == len(texts) + 2 and extra_columns_preserved(rows)
    assert [row.n_tokens for row in rows] == library_counts([row.text for row in rows])


def test_token_count_job_matches_library_on_whole_texts(spark, small_dir):
    documents_pdf = read_pandas(small_dir, "documents")
    counts = library_counts(list(documents_pdf.text))
    assert dict(jobs.unigram_token_counts(spark, small_dir).collect()) == dict(
        zip(documents_pdf.doc_id, counts)
    )
