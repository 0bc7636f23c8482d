"""Tests for topic modeling on synthetic topics and the speeches corpus."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from corpuslake.ml.topics import TopicModel
from corpuslake.operators.vocabulary import vocabulary
from corpuslake.plans import speeches
from corpuslake.runtime import materialize
from tests.support import reference_tokenize, read_pandas

TOPIC_WORDS = [
    "ship sail rope tide".split(),
    "corn barn plow seed".split(),
    "coin bank loan debt".split(),
]


def test_saved_model_recovers_synthetic_topics_and_infers_mixtures_for_new_documents(
    spark, store
):
    rng = np.random.default_rng(0)
    schema = "id int, terms array<string>"
    rows = [
        (doc_id, rng.choice(TOPIC_WORDS[doc_id % 3], 40).tolist())
        for doc_id in range(90)
    ]
    documents = materialize(spark.createDataFrame(rows, schema))
    TopicModel.fit(
        documents, "id", materialize(vocabulary(documents)), k=3, passes=10, starts=4
    ).save(store)
    new_rows = list(
        enumerate(
            [
                *(words * 5 for words in TOPIC_WORDS),
                TOPIC_WORDS[0] * 15 + TOPIC_WORDS[1] * 5 + ["new"],
                ["new"],
                [],
            ]
        )
    )
    result = (
        TopicModel.load(store)
        .mixes(spark.createDataFrame(new_rows, schema), n_top=4)
        .toPandas()
        .sort_values("id")
    )
    assert list(result.id) == [0, 1, 2, 3] and list(result.n_words) == [20, 20, 20, 80]
    assert list(map(set, result.top_words)) == list(
        map(set, [*TOPIC_WORDS, TOPIC_WORDS[0]])
    )
    assert np.take(result.shares.iloc[3], result.topic[:3] - 1) == pytest.approx(
        [0.75, 0.25, 0], abs=0.02
    )


def test_fit_raises_when_topic_model_exceeds_memory_limit(spark, nothing_fits):
    documents = spark.createDataFrame(
        list(enumerate(TOPIC_WORDS)), "id int, terms array<string>"
    )
    with pytest.raises(ValueError, match="3 topics of 12 terms"):
        TopicModel.fit(documents, "id", vocabulary(documents), k=3)


@pytest.mark.slow
def test_speech_topic_mixtures_outperform_unigram_baseline(spark, store):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    result = speeches.speech_topic_model(spark, data_dir, store.root).toPandas()
    table = read_pandas(data_dir, "speeches")
    stop_words = set(read_pandas(data_dir, "stop_words").word)
    bags_of_words = {
        row.speech_id: Counter(reference_tokenize(row.text))
        for row in table.itertuples()
    }
    doc_freq = Counter(
        word for bag in bags_of_words.values() for word in bag.keys() - stop_words
    )
    vocab = sorted(word for word, n in doc_freq.items() if 5 <= n <= len(table) / 2)
    assert set(result.speech_id) == {
        speech_id for speech_id, bag in bags_of_words.items() if bag.keys() & vocab
    }

    counts = np.array(
        [
            [bags_of_words[speech_id][word] for word in vocab]
            for speech_id in result.speech_id
        ]
    )
    mixtures = np.stack(result.shares)
    assert (result.n_words == counts.sum(axis=1)).all() and (
        result.topic == mixtures.argmax(axis=1) + 1
    ).all()
    assert (
        mixtures.shape[1] == 20
        and mixtures.min() >= 0
        and mixtures.sum(axis=1) == pytest.approx(1)
    )
    topic_word = mixtures.T @ counts
    probs = mixtures @ (topic_word / topic_word.sum(axis=1, keepdims=True))
    baseline = counts.sum(axis=0) / counts.sum()
    assert (counts * np.log(probs / baseline)).sum() / counts.sum() >= 0.36

    stored = (
        store.read("topic_words")
        .toPandas()
        .sort_values(["probability", "word"], ascending=[False, True])
    )
    assert len(stored) == 20 * len(vocab) and np.allclose(
        stored.groupby("topic").probability.sum(), 1
    )
    top_words = stored.groupby("topic").word.agg(lambda words: list(words[:10]))
    assert (result.top_words.map(list) == result.topic.map(top_words)).all()
