"""Topic modeling for the speech corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corpuslake.ml.topics import PASSES, TopicModel
from corpuslake.operators.vocabulary import prune, vocabulary
from corpuslake.plans.speeches.inputs import KEY, word_arrays
from corpuslake.plans.word_lists import all_stop_words
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store


def speech_topic_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 20,
    min_speeches: int = 5,
    max_share: float = 0.5,
    passes: int = PASSES,
    starts: int = 1,
) -> DataFrame:
    """Fit ``k`` topics and return each speech's topic distribution and its dominant topic's top ten words.

    The vocabulary is the content words found in at least ``min_speeches`` speeches and at most ``max_share`` of
    all speeches. Speeches with no in-vocabulary words are omitted. Writes ``topic_words`` (word probabilities
    per topic) and the ``model``.
    """
    store = Store.for_job(spark, out_dir, "speech_topic_model")
    docs = materialize(
        all_stop_words(spark, data_dir).drop_from_arrays(
            word_arrays(spark, data_dir), KEY, "terms"
        )
    )
    vocab = prune(vocabulary(docs), docs.count(), max_share=max_share).filter(
        col("doc_count") >= min_speeches
    )
    model = TopicModel.fit(docs, KEY, materialize(vocab), k, passes, starts)
    model.save(store)
    store.write(
        "topic_words", model.word_probabilities(spark).withColumnRenamed("term", "word")
    )
    return model.mixes(docs)
