"""Jobs that run each operator on its full input table in a data directory, using production settings."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    crc32,
    expr,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    xxhash64,
)

from corpuslake.llm import mixing, warc
from corpuslake.llm.bpe import BpeTokenizer
from corpuslake.llm.decontamination import flag_contamination, wordless_items
from corpuslake.llm.language_id import UNDETERMINED, LanguageModel
from corpuslake.llm.near_duplicates import near_duplicate_groups
from corpuslake.llm.neighbors import nearest_neighbors
from corpuslake.llm.phrase_counts import count_phrases
from corpuslake.llm.phrases import top_k_phrases, drop_nested_phrases, score_phrases
from corpuslake.llm.repeats import remove_repeats
from corpuslake.llm.sharding import assign_shards, shard_names, write_shards
from corpuslake.llm.token_alignment import TokenAligner
from corpuslake.llm.token_counts import UnigramVocabulary, count_tokens
from corpuslake.llm.tokenizer_pair import TokenizerPair
from corpuslake.llm.toxicity import ToxicityModel
from corpuslake.operators.joins import lookup_join, salted_join
from corpuslake.runtime import materialize_as_table
from corpuslake.sources import filesystem, tables
from corpuslake.sources.store import Store

SCHEMAS = {
    "documents": tables.SCHEMAS["documents"],
    "embeddings": tables.SCHEMAS["embeddings"],
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """Return the URI of a file under ``$TOKENIZER_DIR``, which is treated as a local path unless it is a URI."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return (
        f"{tokenizer_dir}/{name}"
        if "://" in tokenizer_dir
        else f"file://{os.path.abspath(tokenizer_dir)}/{name}"
    )


def _is_in_fold(fold: int, folds: int) -> Column:
    """Test fold membership by CRC32 of ``doc_id``, so other tools can reproduce it. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def archived_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to indexed WARC archives, read them back, and return each page's payload size and digest.

    Writes ``warc``. A revisit record reports the size and digest of the response it refers to.
    """
    with Store.for_job(spark, out_dir, "archived_pages").new_version(
        "warc"
    ) as warc_dir:
        index = warc.write_archives(read_table(spark, data_dir, "pages"), warc_dir)
    records = materialize_as_table(
        warc.read_records(index, warc_dir).selectExpr(
            "page_id",
            "bigint(length(payload)) AS payload_bytes",
            "if(refers_to IS NULL, sha2(payload, 256), payload_digest) AS payload_digest",
            "record_type",
            "refers_to",
        )
    )
    responses = records.filter("refers_to IS NULL")
    revisits = records.filter("refers_to IS NOT NULL")
    sizes = responses.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload_bytes"
    )
    sizes = materialize_as_table(sizes.distinct())
    return responses.unionByName(
        revisits.drop("payload_bytes").join(
            sizes, ["refers_to", "payload_digest"], "left"
        )
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.7,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a positive-unlabeled toxicity classifier on two of three folds and score every document.

    Non-toxic labels are only used to estimate the class prior; the classifier never sees them. Writes ``model``.
    """
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(1, 3)
    )
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_in_fold(1, 3) & col("toxic").isin(0, 1)
    )
    train_docs = documents.filter(~col("held_out")).select("doc_id", "text")
    toxic_docs = lookup_join(
        train_docs, labels.filter("toxic = 1").select("doc_id"), "doc_id", "semi"
    )
    model = ToxicityModel.fit(
        toxic_docs, train_docs, prior=labels.agg(avg("toxic")).first()[0] or 0.0
    )
    model.save(Store.for_job(spark, out_dir, "toxicity_scores"), "model")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return model.score(documents).select("doc_id", "held_out", "score", predicted)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document with a byte-level BPE tokenizer, and return digests of both results."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = BpeTokenizer.compile(
        documents, tokenizer_file or tokenizer_path(BPE_FILE)
    )
    return tokenizer.round_trip(documents).select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for ``n_tokens`` and the SHA-256 digests of comma-joined ``token_ids`` and ``decoded`` text."""
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def unigram_token_counts(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document using the vocabulary and scores of a SentencePiece model."""
    model_bytes = filesystem.read_bytes(spark, model_file or tokenizer_path(PIECE_FILE))
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        UnigramVocabulary.from_sentencepiece(model_bytes),
    )
    return counts.select("doc_id", "n_tokens")


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 0.5,
    out_dir: str | None = None,
) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the matched item and its position.

    Writes ``wordless_items``, the only items excluded from the search.
    """
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    Store.for_job(spark, out_dir, "benchmark_contamination").write(
        "wordless_items", wordless_items(benchmark)
    )
    return flag_contamination(
        documents.select("doc_id", "text"), benchmark, min_score=min_score
    ).drop("text")


def repeated_strings(
    spark: SparkSession, data_dir: str, *, window: int = 100
) -> DataFrame:
    """Remove ``window``-byte substrings that also occur at an earlier position, and return per-document statistics."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents, window=window).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, *, similarity: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity, keeping the first document in each group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity=similarity
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 64, out_dir: str | None = None
) -> DataFrame:
    """Assign each document to a shard and return a manifest of the written documents. Writes ``shards``."""
    sharded_docs = assign_shards(
        read_table(spark, data_dir, "documents"), shard_names(shards)
    )
    with Store.for_job(spark, out_dir, "document_shards").new_version(
        "shards"
    ) as shard_dir:
        written_docs = write_shards(sharded_docs, shard_dir)
    return written_docs.selectExpr(
        "doc_id", "slot", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def document_languages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train a language identifier on three of four folds and predict every document's language. Writes ``model``."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, 4)
    )
    model = LanguageModel.fit(documents.filter(~col("held_out")))
    model.save(Store.for_job(spark, out_dir, "document_languages"), "model")
    return model.identify(documents).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each vector whose ID is divisible by ``query_every``, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings, k
    )


def mixed_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = (5, 2, 1),
    scale: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Resample sources to ``scale`` times their total word count and report the words each document contributes.

    ``weights`` are assigned to sources round-robin. Writes ``sources``, with their targets and rates, and ``mix``,
    the resampled corpus from which ``taken`` is computed.
    """
    store = Store.for_job(spark, out_dir, "mixed_sources")
    documents = read_table(spark, data_dir, "documents").withColumn(
        "text_hash", xxhash64("text")
    )
    doc_key = struct("doc_id", "text_hash", "source").alias("document")
    sizes = materialize_as_table(
        documents.select(doc_key, mixing.word_count("text").alias("size"))
    )
    sources = mixing.assign_weights_round_robin(
        mixing.source_sizes(sizes, source="document.source"), weights
    )
    sources = store.write(
        "sources",
        mixing.repetition_rates(sources, scale=scale, max_repeats=max_repeats),
    )
    resampled = store.write(
        "mix",
        mixing.resample_documents(
            documents, sources, key=("doc_id", "text_hash"), seed=seed
        ),
    )

    counts = salted_join(
        sizes,
        resampled.groupBy(doc_key).agg(F.max("copy").alias("copies")),
        ["document"],
        "left",
    )
    targets = sources.select(struct("source").alias("of"), "source_size", "target")
    return lookup_join(
        counts.withColumn("of", struct("document.source")), targets, "of"
    ).selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(copies, 0) AS taken",
        "document.source",
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    *,
    bpe_file: str | None = None,
    piece_file: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report corpus-wide support for its links.

    Writes ``tokens``, the output of both tokenizers, and ``link_counts``, the document frequency of each linked
    pair of token IDs.
    """
    store = Store.for_job(spark, out_dir, "tokenizer_alignment")
    pair = TokenizerPair.load(
        spark,
        bpe_file or tokenizer_path(BPE_FILE),
        piece_file or tokenizer_path(PIECE_FILE),
    )
    documents = read_table(spark, data_dir, "documents").withColumn(
        "row", monotonically_increasing_id()
    )
    tokens = store.write(
        "tokens", pair.encode(documents).select("row", "doc_id", "a_ids", "b_ids")
    )
    aligner = TokenAligner(*pair.token_lengths)
    support = aligner.link_support(
        tokens, store.write("link_counts", aligner.link_counts(tokens)), "row"
    )
    array_cols_by_alias = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_cuts",
        "n_links": "a_links",
    }
    size_cols = (
        size(column).cast("bigint").alias(alias)
        for alias, column in array_cols_by_alias.items()
    )
    digest = expr("if(groups = '', '', sha2(groups, 256)) AS groups_sha256")
    joined = (
        aligner.align(tokens)
        .select("row", "doc_id", *size_cols, digest)
        .join(support.hint("merge"), "row")
    )
    return joined.select(
        "doc_id", *array_cols_by_alias, "n_best", "count_sum", "groups_sha256"
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = 30,
    k: int = 2000,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the top ``k`` collocations of two to four words per language, ranked by association score.

    ``a`` is the phrase count, ``n`` is the language's total word count, and ``l`` and ``r`` are the counts of the
    left and right parts of the phrase's weakest split. Writes ``phrase_counts`` for all frequent words and phrases.
    """
    documents = read_table(spark, data_dir, "documents").fillna(UNDETERMINED, "lang")
    counts = count_phrases(documents, min_count=min_count, group="lang")
    counts = Store.for_job(spark, out_dir, "phrase_collocations").write(
        "phrase_counts", counts
    )
    scored = materialize_as_table(
        score_phrases(materialize_as_table(drop_nested_phrases(counts)), counts)
    )
    return top_k_phrases(scored, k).selectExpr(
        "group AS lang",
        "rank",
        "phrase",
        "occurrences AS a",
        "`left` AS l",
        "`right` AS r",
        "total AS n",
        "score",
    )


JOBS = {
    job.__name__: job
    for job in (
        archived_pages,
        document_languages,
        toxicity_scores,
        near_duplicate_components,
        repeated_strings,
        benchmark_contamination,
        bpe_round_trip,
        unigram_token_counts,
        document_shards,
        nearest_embeddings,
        mixed_sources,
        tokenizer_alignment,
        phrase_collocations,
    )
}
