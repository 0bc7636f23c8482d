"""Test stemming, hashing, sketch and matrix jobs against Python references, since SQL cannot express them."""

from __future__ import annotations

import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
import regex
from corpuslake.ml.word_classes import WORD_CLASSES, Tagger
from corpuslake.operators.completion import complete_stems
from corpuslake.operators.matrices import to_wide, vectorize
from corpuslake.operators.sketches import frequent_items
from corpuslake.plans import movies, reviews, speeches
from corpuslake.plans.speeches import word_pairs
from corpuslake.plans.statements import load_sql
from corpuslake.runtime import materialize
from tests.support import (
    reference_tokenize,
    initial_plan,
    read_pandas,
    collect_sorted,
    run_sql,
    settings_changed,
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def reference_clean_tokens(text, stop_words):
    normalized = regex.sub(r"[\p{White_Space}\p{Cc}\[\]?:\-.,$\\]", " ", text or "")
    cleaned = normalized.translate(
        str.maketrans("", "", string.digits + string.punctuation)
    ).lower()
    return [word for word in cleaned.split(" ") if word and word not in stop_words]


def basic_stop_words(tables):
    return set(read_pandas(tables, "stop_words").query("list_name == 'basic'").word)


def review_words(tables):
    table = read_pandas(tables, "reviews").drop_duplicates("review_id")
    return table.assign(
        words=[
            reference_tokenize(text) if text != "NA" else []
            for text in table.review_text
        ]
    )


def test_stems_are_completed_by_count_then_by_code_point(spark, either_size):
    words = {
        "happy": 9,
        "run": 2,
        "runs": 5,
        "rung": 5,
        "runé": 5,
        "r%n_": 1,
        "🙂🙂🙂🙂": 3,
        "x" * 5000: 1,
    }
    terms = ["", "happi", "r%n", "r_n", "run", "runs", "x" * 4999, "🙂🙂"]
    stems = spark.createDataFrame(list(zip(terms)), "term string")
    assert collect_sorted(
        complete_stems(
            stems, spark.createDataFrame(list(words.items()), "word string, n bigint")
        )
    ) == [
        ("", 0, None, 0),
        ("happi", 0, None, 0),
        ("r%n", 1, "r%n_", 1),
        ("r_n", 0, None, 0),
        ("run", 4, "rung", 5),
        ("runs", 1, "runs", 5),
        ("x" * 4999, 1, "x" * 5000, 1),
        ("🙂🙂", 1, "🙂🙂🙂🙂", 3),
    ]


def test_sparse_matrix_round_trip_preserves_word_counts(spark, tables, store):
    speeches.sparse_matrix_round_trip(spark, tables, store.root)
    table = read_pandas(tables, "speeches")
    word_counts = Counter(
        (row.speech_id, word)
        for row in table.itertuples()
        for word in reference_tokenize(row.text)
    )
    assert collect_sorted(store.read("counts")) == sorted(
        (*key, n) for key, n in word_counts.items()
    )


@pytest.mark.parametrize("pairs_per_bucket", [10**6, 1000, 50])
def test_word_pair_counts_writes_all_pairs(
    spark, odd_dir, store, monkeypatch, pairs_per_bucket
):
    monkeypatch.setattr(word_pairs, "_PAIRS_PER_BUCKET", pairs_per_bucket)
    result = speeches.word_pair_counts(spark, odd_dir, store.root)
    with settings_changed(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert regex.search(
            r"PartitionFilters: \[[^\]]*bucket#\d+ = pmod\(-?\d+, n_buckets",
            initial_plan(result),
        )
    stop_words = set(read_pandas(odd_dir, "stop_words").word)
    word_sets = [
        set(reference_tokenize(text)) - stop_words
        for text in read_pandas(odd_dir, "speeches").text
    ]
    pairs = Counter(
        (first, second)
        for words in word_sets
        for first in words
        for second in words - {first}
    )
    assert collect_sorted(
        store.read("word_pairs").select("item1", "item2", "n")
    ) == sorted((*pair, n) for pair, n in pairs.items())
    assert collect_sorted(result) == sorted(
        (*pair, n) for pair, n in pairs.items() if pair[0] == "harbor"
    )
    min_buckets = len(pairs) / pairs_per_bucket
    assert (
        min_buckets <= store.read("word_pairs").first().n_buckets <= 1 + 8 * min_buckets
    )


def make_documents_df(spark, matrix):
    rows = [
        (doc, np.repeat(np.arange(len(n)), n).astype(str).tolist())
        for doc, n in enumerate(matrix)
    ]
    return materialize(
        spark.createDataFrame(rows, "doc int, terms array<string>").coalesce(2)
    )


def test_lsa_topics_match_numpy_svd(spark, tables, store):
    result = (
        movies.movie_lsa_topics(spark, tables, store.root)
        .toPandas()
        .set_index("review_key")
    )
    entries = run_sql(load_sql(movies.movie_l1_matrix), tables).to_pandas()
    tf = entries.pivot(index="review_key", columns="term", values="weight").reindex(
        result.index
    )
    u, singular_values, _ = np.linalg.svd(
        (tf * np.log(len(tf) / tf.count())).fillna(0), full_matrices=False
    )
    expected = np.pad(u * singular_values, [(0, 0), (0, 10)])[:, :10]
    assert (
        len(result) == len(read_pandas(tables, "movie_reviews"))
        and result.n_terms.sum() == entries.n.sum()
    )
    assert np.allclose(np.abs(np.stack(result.topics)), np.abs(expected), atol=1e-3)
    assert (
        store.read("loadings").count()
        == store.read("vocabulary").count()
        == tf.shape[1]
    )


def test_hashed_vectors(spark, tables):
    result = (
        movies.movie_hashed_vectors(spark, tables)
        .toPandas()
        .merge(read_pandas(tables, "movie_reviews"))
    )
    buckets_by_words = {}
    for row in result.itertuples():
        words = reference_tokenize(row.review)
        terms = [*words, *pairwise(words)]
        assert (row.n_terms, row.n_distinct, sum(row.counts)) == (
            len(terms),
            len(set(terms)),
            len(terms),
        )
        assert list(row.buckets) == sorted({bucket % 2**14 for bucket in row.buckets})
        assert buckets_by_words.setdefault(tuple(words), list(row.buckets)) == list(
            row.buckets
        )
    assert (
        0.95 * result.n_distinct.sum()
        <= result.buckets.map(len).sum()
        <= result.n_distinct.sum()
    )


def test_to_wide_fills_missing_terms_with_zeros(spark):
    documents = spark.createDataFrame(
        [(1, ["id", "b", "id"]), (2, ["c"] * 3), (3, [])], "id int, terms array<string>"
    )
    vocab_df = spark.createDataFrame(
        list(enumerate(["b", "c", "id"])), "index long, term string"
    )
    wide_df = to_wide(vectorize(documents, vocab_df, "id"), vocab_df)
    assert wide_df.columns == ["id", "w1_b", "w2_c", "w3_id"]
    assert collect_sorted(wide_df) == [(1, 1, 0, 2), (2, 0, 3, 0), (3, 0, 0, 0)]


def check_frequent_items(rows, counts, min_support, error):
    estimates = {value: estimate for value, estimate, _ in rows}
    total = counts.total()
    assert {row.total for row in rows} == {total}
    assert all(
        value in estimates for value, n in counts.items() if n >= min_support * total
    )
    for value, estimate in estimates.items():
        assert counts[value] >= (min_support - 2 * error) * total
        assert abs(estimate - counts[value]) <= error * total


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    values = spark.range(0, 200_000, numPartitions=300).selectExpr(
        "string(if(id % 3 = 0, id % 7 * (id % 11), id)) AS value"
    )
    check_frequent_items(
        frequent_items(values, "value", 0.01, 0.002).collect(),
        Counter(values.toPandas().value),
        0.01,
        0.002,
    )


def test_top_bigram_estimates(spark, tables):
    stop_words = set(read_pandas(tables, "stop_words").word)
    bigrams = (pair for words in review_words(tables).words for pair in pairwise(words))
    counts = Counter(" ".join(pair) for pair in bigrams if stop_words.isdisjoint(pair))
    check_frequent_items(
        reviews.approx_top_bigrams(spark, tables).collect(), counts, 0.001, 0.0001
    )


def test_vocabulary_size_estimates(spark, tables):
    table = review_words(tables)
    months = table.received_at.dt.strftime("%Y-%m")
    result = collect_sorted(reviews.approx_vocabulary_size(spark, tables))
    assert [row[0] for row in result] == sorted(set(months))
    for month, n_tokens, n_words, n_bigrams in result:
        texts = table.words[months <= month]
        assert n_tokens == texts.map(len).sum()
        assert n_words == pytest.approx(
            len({word for words in texts for word in words}), rel=0.05, abs=2
        )
        assert n_bigrams == pytest.approx(
            len({pair for words in texts for pair in pairwise(words)}), rel=0.05, abs=2
        )


def test_tagger_accuracy_on_held_out_sentences_and_unseen_words(spark, data_dir, store):
    sentences = spark.read.parquet(f"{data_dir}/tagged_sentences.parquet").where(
        "size(tokens) > 0"
    )
    sentences = sentences.selectExpr("*", "array_join(tokens.word, ' ') AS text")
    train = sentences.where("pmod(hash(text), 4) > 0")
    test = sentences.where("pmod(hash(text), 4) = 0")
    Tagger.fit(train).save(store)
    predictions = {
        row[:2]: row.word_class
        for row in Tagger.load(store).tag(test, "sentence_id", "text").collect()
    }
    train_vocab = {
        word for row in train.collect() for word in reference_tokenize(row.text)
    }
    outcomes = pd.DataFrame(
        (word in train_vocab, predictions[row.sentence_id, position] == tag)
        for row in test.collect()
        for position, (word, tag) in enumerate(
            ((w, t) for token, t in row.tokens for w in reference_tokenize(token)), 1
        )
        if tag in ("noun", "verb", "adjective", "adverb")
    ).groupby(0)[1]
    assert (
        outcomes.size().sum() >= 200
        and outcomes.mean()[True] >= 0.93
        and outcomes.mean()[False] >= 0.75
    )


def test_every_frequent_informative_word_is_tagged(spark, tables):
    stop_words = set(read_pandas(tables, "stop_words").word)
    informative_tokens = [
        (row.review_id, position, word)
        for row in review_words(tables).itertuples()
        for position, word in enumerate(row.words, 1)
        if word not in stop_words
        and regex.fullmatch(r"\p{L}{2,}", word)
        and not regex.search(r"(.)\1\1", word)
    ]
    word_counts = Counter(word for _, _, word in informative_tokens)
    expected = sorted(
        token for token in informative_tokens if word_counts[token[-1]] >= 10
    )
    assert (
        collect_sorted(
            reviews.review_word_classes(spark, tables).dropna().drop("word_class")
        )
        == expected
    )


def test_consistently_annotated_review_words_get_majority_tag(spark, data_dir):
    tokens = pd.DataFrame(
        read_pandas(data_dir, "tagged_sentences").tokens.explode().dropna().tolist()
    ).dropna()
    tokens = tokens[tokens.word_class.isin(WORD_CLASSES)]
    counts = pd.crosstab(tokens.word.str.lower(), tokens.word_class)
    top_tags = counts[
        (counts.sum(axis=1) >= 10) & (counts.max(axis=1) >= 0.9 * counts.sum(axis=1))
    ].idxmax(axis=1)
    result = (
        reviews.review_word_classes(spark, data_dir)
        .toPandas()
        .join(top_tags.rename("usual"), "word", "inner")
    )
    accuracy_by_tag = (result.word_class == result.usual).groupby(result.usual).mean()
    assert len(accuracy_by_tag) >= 3 and accuracy_by_tag.min() >= 0.85
