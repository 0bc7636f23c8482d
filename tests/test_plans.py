"""Test the physical plans generated for large tables."""

from __future__ import annotations

import re

import pytest

from corpuslake.plans import documents, movies, speeches
from corpuslake.sources import tables
from tests.support import initial_plan


@pytest.fixture(autouse=True)
def tables_count_as_large(monkeypatch):
    monkeypatch.setattr(tables, "_ROW_GROUP_BYTES", 0)


def shuffle_keys(plan: str) -> set[str]:
    return set(re.findall(r"Exchange (?:hash|range)partitioning\((\w+)#", plan))


@pytest.mark.parametrize(
    "job",
    [
        speeches.speech_tokens,
        speeches.speech_sentences,
        speeches.zipf_curve,
        speeches.word_share_by_speech,
        documents.clean_documents,
        movies.movie_hashed_vectors,
        movies.movie_l1_matrix,
        movies.movie_sample_split,
    ],
)
def test_per_document_jobs_do_not_shuffle(spark, small_dir, job):
    assert not shuffle_keys(initial_plan(job(spark, small_dir)))


@pytest.mark.parametrize(
    "job",
    [
        speeches.zipf_curve,
        speeches.top_bigrams_by_speech,
        speeches.speech_sentences,
        movies.movie_ngram_vocabulary,
    ],
)
def test_text_is_tokenized_once(spark, small_dir, job):
    assert initial_plan(job(spark, small_dir)).count("regexp_extract_all") == 1


def test_vocabulary_shuffles_only_by_term(spark, small_dir):
    assert shuffle_keys(
        initial_plan(movies.movie_ngram_vocabulary(spark, small_dir))
    ) == {"term"}
