"""Vectorize movie reviews using a pruned vocabulary, feature hashing or latent semantic analysis (LSA)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from corpuslake.functions.tokens import ngrams_up_to, words
from corpuslake.ml.decomposition import topic_loadings
from corpuslake.operators.matrices import hashed_counts, explode_cells, vectorize
from corpuslake.operators.projection import project
from corpuslake.operators.sampling import DEFAULT_SEED, exact_sample
from corpuslake.operators.vocabulary import prune, vocabulary
from corpuslake.operators.weighting import with_idf
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store
from corpuslake.sources.tables import read_with_parallelism, read_table

KEY = "review_key"
# First- and second-person pronouns are treated as stop words because they carry no information about a movie.
PRONOUNS = (
    "i",
    "me",
    "my",
    "myself",
    "we",
    "our",
    "ours",
    "ourselves",
    "you",
    "your",
    "yours",
)


def _term_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's ``terms``: the unigrams and bigrams generated after removing ``PRONOUNS``."""
    filtered_words = F.filter(words("review"), lambda word: ~word.isin(*PRONOUNS))
    reviews = read_with_parallelism(spark, data_dir, "movie_reviews").select(
        KEY, filtered_words.alias("words")
    )
    return reviews.select(KEY, ngrams_up_to("words", 2, "_").alias("terms"))


def _pruned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms with at least 10 occurrences and a document frequency of 0.1% to 50%, with IDF weights."""
    n_reviews = read_table(spark, data_dir, "movie_reviews").count()
    terms = vocabulary(_term_arrays(spark, data_dir))
    return with_idf(
        prune(terms, n_reviews, min_count=10, min_share=0.001, max_share=0.5), n_reviews
    )


def movie_ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unigram and bigram vocabulary with counts, excluding very rare and very common terms."""
    return _pruned_vocabulary(spark, data_dir).select("term", "term_count", "doc_count")


def movie_l1_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's term counts and L1-normalized weights over the pruned vocabulary."""
    vocab = materialize(_pruned_vocabulary(spark, data_dir).select("term"))
    return explode_cells(
        vectorize(_term_arrays(spark, data_dir), vocab, KEY), KEY
    ).withColumnRenamed("tf", "weight")


def movie_hashed_vectors(
    spark: SparkSession, data_dir: str, *, width: int = 2**14
) -> DataFrame:
    """Count each review's unigrams and bigrams in ``width`` hash buckets, without fitting a vocabulary."""
    reviews = read_with_parallelism(spark, data_dir, "movie_reviews").select(
        KEY, words("review").alias("words")
    )
    terms = reviews.select(KEY, ngrams_up_to("words", 2, "_").alias("terms"))
    hashed = terms.select(
        KEY,
        expr("bigint(size(terms)) AS n_terms"),
        expr("bigint(size(array_distinct(terms))) AS n_distinct"),
        hashed_counts("terms", width).alias("vector"),
    )
    return hashed.selectExpr(
        KEY, "n_terms", "n_distinct", "vector.term AS buckets", "vector.n AS counts"
    )


def movie_lsa_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, topics: int = 10
) -> DataFrame:
    """Project each review onto the top LSA topics of the TF-IDF matrix.

    Writes ``vocabulary`` with IDF weights, and the term-topic ``loadings``.
    """
    store = Store.for_job(spark, out_dir, "movie_lsa_topics")
    vocab = store.write("vocabulary", _pruned_vocabulary(spark, data_dir)).select(
        "term", "idf"
    )
    reviews = materialize(_term_arrays(spark, data_dir))
    loadings = store.write("loadings", topic_loadings(reviews, vocab, topics))
    weighted_loadings = loadings.join(vocab, "term").withColumn(
        "vector", expr("transform(vector, x -> x * idf)")
    )
    return project(reviews, materialize(weighted_loadings), KEY, topics).selectExpr(
        KEY,
        "n_known AS n_terms",
        "transform(vector, x -> x / greatest(n_known, 1)) AS topics",
    )


def movie_sample_split(
    spark: SparkSession, data_dir: str, *, size: int = 4000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` reviews, capped at 80% of the total, as ``train`` and assign the rest to ``test``."""
    flagged = exact_sample(
        read_table(spark, data_dir, "movie_reviews"),
        KEY,
        size,
        max_share=0.8,
        seed=seed,
    )
    return flagged.selectExpr(KEY, "if(drawn, 'train', 'test') AS split", "review")
