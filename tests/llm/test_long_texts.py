"""Test that processing long texts in chunks does not change the results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from corpuslake.llm import segments, texts
from corpuslake.llm.minhash import shingle_sets
from corpuslake.llm.ragged import Ragged
from corpuslake.llm.toxicity import ToxicityModel
from tests.llm.support import EDGE_CASE_TEXTS, random_text

TEXTS = pa.array(
    [
        random_text(300, 1),
        *EDGE_CASE_TEXTS[1:],
        "漢字かな\U0001f600" * 40,
        " ".join(EDGE_CASE_TEXTS[1:]),
        "",
        random_text(90, 2),
        "",
    ]
)
KEYWORD_HASHES = np.unique(
    texts.word_hashes(pa.array([random_text(30, 1)])).values.view(np.int64)
)
TEXT_FUNCTIONS = {
    "classes": lambda: texts.categories(Ragged.of_bytes(TEXTS).values),
    "words": lambda: texts.word_hashes(TEXTS).to_lists(),
    "shingles": lambda: shingle_sets(TEXTS, 5).to_lists(),
    "segments": lambda: np.array(segments.find_segments(Ragged.of_bytes(TEXTS), 20)),
    "toxicity": lambda: ToxicityModel(
        KEYWORD_HASHES, np.linspace(0, 0.1, len(KEYWORD_HASHES)), -3.0
    ).predict(TEXTS),
}


@pytest.mark.parametrize("size", [5, 16, 101])
@pytest.mark.parametrize("reader", TEXT_FUNCTIONS)
def test_results_are_independent_of_chunk_size(monkeypatch, reader, size):
    expected = TEXT_FUNCTIONS[reader]().tolist()
    monkeypatch.setattr(texts, "CHUNK_BYTES", size)
    monkeypatch.setattr(segments, "_WINDOWS_AT_ONCE", size)
    assert TEXT_FUNCTIONS[reader]().tolist() == expected
