"""Review vocabulary analysis: word counts, stems, bigrams and vocabulary growth.

An informative word is an alphabetic non-stop word of at least two letters, with no letter three times in a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from corpuslake.functions.stemming import stemmed
from corpuslake.functions.tokens import words
from corpuslake.functions.values import utc_month, parse_integer
from corpuslake.ml.word_classes import Tagger
from corpuslake.operators.collocations import collocation_test
from corpuslake.operators.frequency import count_by, log_histogram
from corpuslake.operators.joins import lookup_join
from corpuslake.operators.matrices import vectorize
from corpuslake.operators.sketches import cumulative_approx_distinct, frequent_items
from corpuslake.operators.tokenize import (
    explode_bigrams,
    filter_informative,
    explode_words,
    explode_words_with_previous,
)
from corpuslake.operators.vocabulary import merge_rare_terms, assign_term_indices
from corpuslake.operators.word_lists import WordList
from corpuslake.plans.reviews.inputs import KEY, MIN_COUNT, informative_words, reviews
from corpuslake.plans.speeches import inputs as speech_inputs
from corpuslake.plans.word_lists import all_stop_words
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store
from corpuslake.sources.tables import read_with_parallelism
from corpuslake.streaming.monthly_vocabulary import MonthlyVocabulary


def _frequent_words(
    records: DataFrame, stop_words: WordList, min_count: int
) -> DataFrame:
    tokens = filter_informative(
        explode_words(records, "review_text"), stop_words, "word"
    )
    return count_by(tokens, col("word").alias("term")).filter(col("n") >= min_count)


def bags_of_words(
    records: DataFrame, stop_words: WordList, min_count: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Vectorize materialized reviews into ``cells`` over frequent informative words; also return that vocabulary.

    Parses ``age`` as an integer and drops reviews with no vocabulary words. Writes ``vocabulary``.
    """
    vocab = store.write(
        "vocabulary",
        assign_term_indices(_frequent_words(records, stop_words, min_count)),
    ).drop("n")
    tokenized = records.withColumns(
        {"age": parse_integer("age"), "terms": words("review_text")}
    ).drop("review_text")
    return vectorize(tokenized, vocab, KEY).filter("size(cells) > 0"), vocab


def review_bag_of_words(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Return each review's metadata and its counts of frequent informative words.

    Writes ``vocabulary`` and ``features``, whose sparse rows have one index per vocabulary word.
    Reviews with no vocabulary words are dropped.
    """
    store = Store.for_job(spark, out_dir, "review_bag_of_words")
    records = materialize(
        reviews(spark, data_dir, "clothing_id", "age", "rating", "review_text")
    )
    vectorized, _ = bags_of_words(
        records, all_stop_words(spark, data_dir), min_count, store
    )
    array_cols = {
        "indices": col("cells.index"),
        "words": col("cells.term"),
        "counts": col("cells.n"),
    }
    return store.write(
        "features", vectorized.withColumns(array_cols).drop("cells")
    ).drop("indices")


def review_stem_counts(
    spark: SparkSession, data_dir: str, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Count occurrences and forms of informative words per stem; rare stems are merged into ``infrequent``."""
    word_counts = count_by(informative_words(spark, data_dir), "word").withColumn(
        "stem", stemmed("word")
    )
    stem_counts = word_counts.groupBy("stem").agg(
        expr("sum(n) AS n"), expr("count(*) AS n_forms")
    )
    return merge_rare_terms(stem_counts, "stem", min_count)


def review_collocations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Run a collocation significance test on frequent bigrams of informative words.

    Writes ``significant_pairs``.
    """
    store = Store.for_job(spark, out_dir, "review_collocations")
    bigrams = explode_bigrams(reviews(spark, data_dir, "review_text"), "review_text")
    counts = count_by(
        filter_informative(bigrams, all_stop_words(spark, data_dir), "word1", "word2"),
        "word1",
        "word2",
    )
    test_results = materialize(collocation_test(counts.filter(col("n") >= min_count)))
    store.write(
        "significant_pairs",
        test_results.filter("significant").select("word1", "word2", "n", "g2"),
    )
    return test_results


def review_word_classes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Tag each occurrence of a frequent informative word as noun, verb, adjective, adverb or other.

    The part-of-speech tagger is trained on the ``tagged_sentences`` table and saved as ``tagger``.
    """
    tagger = Tagger.fit(read_with_parallelism(spark, data_dir, "tagged_sentences"))
    tagger.save(Store.for_job(spark, out_dir, "review_word_classes"))
    records = materialize(reviews(spark, data_dir, "review_text"))
    vocab = materialize(
        _frequent_words(records, all_stop_words(spark, data_dir), min_count).selectExpr(
            "term AS word"
        )
    )
    tagged = tagger.tag(records, KEY, "review_text")
    return lookup_join(tagged, vocab, "word", "semi").select(tagged.columns)


def frequency_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Build log-scale histograms of review word counts and speech term frequencies to show their long tails."""
    tokens = explode_words(reviews(spark, data_dir, "review_text"), "review_text")
    review_counts = count_by(
        all_stop_words(spark, data_dir).drop_rows(tokens, "word"), "word"
    )
    speech_frequencies = speech_inputs.word_counts(spark, data_dir)
    return (
        log_histogram(review_counts, "n", bins)
        .selectExpr("'review_counts' AS series", "*")
        .union(
            log_histogram(speech_frequencies, "tf", bins).selectExpr(
                "'speech_shares'", "*"
            )
        )
    )


def review_vocabulary_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_count: int = MIN_COUNT,
    through: str | None = None,
) -> DataFrame:
    """Incrementally update the vocabulary stored in ``out_dir`` with unprocessed months.

    Returns the frequent informative words with the month in which each ``entered`` the vocabulary.
    The latest month may be incomplete, so it is recomputed on every run until a later month has
    reviews. ``through`` is the last month to load and must be known to be complete.
    """
    monthly_vocab = MonthlyVocabulary(
        Store.for_job(spark, out_dir, "review_vocabulary_refresh"), min_count
    )
    pending = reviews(
        spark,
        data_dir,
        "received_at",
        "review_text",
        where=monthly_vocab.is_due("received_at", through),
    )
    tokens = explode_words(
        pending.select(KEY, utc_month("received_at").alias("month"), "review_text"),
        "review_text",
    )
    totals = monthly_vocab.load(
        filter_informative(tokens, all_stop_words(spark, data_dir), "word"),
        KEY,
        all_ended=bool(through),
    )
    return totals.filter("entered IS NOT NULL")


def approx_top_bigrams(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.001,
    error: float = 0.0001,
) -> DataFrame:
    """Find content bigrams with a relative frequency of at least ``min_share``, using a fixed-memory sketch."""
    bigrams = explode_bigrams(reviews(spark, data_dir, "review_text"), "review_text")
    content_bigrams = all_stop_words(spark, data_dir).drop_rows(
        bigrams, "word1", "word2"
    )
    return frequent_items(content_bigrams, "bigram", min_share, error)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative token counts and approximate distinct word and bigram counts as of each month's end."""
    reviews_with_month = reviews(spark, data_dir, "received_at", "review_text").select(
        utc_month("received_at").alias("received_month"), "review_text"
    )
    terms = explode_words_with_previous(
        reviews_with_month, "review_text", keep_empty=True
    ).selectExpr(
        "received_month",
        "posexplode(array(word, concat(previous, ' ', word))) AS (is_bigram, term)",
    )
    return (
        cumulative_approx_distinct(terms, "term", "received_month", by="is_bigram")
        .groupBy("received_month")
        .agg(
            expr("max(n) FILTER (WHERE is_bigram = 0) AS n_tokens"),
            expr("max(n_distinct) FILTER (WHERE is_bigram = 0) AS distinct_words"),
            expr("max(n_distinct) FILTER (WHERE is_bigram = 1) AS distinct_bigrams"),
        )
    )
