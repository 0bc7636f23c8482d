"""Near-duplicate document clustering using MinHash LSH banding and star-graph candidate edges.

1. Documents with identical shingle sets are linked to the one with the smallest id, which represents them.
2. Each bucket member is compared only with the bucket's center (smallest id), so a bucket of size n yields
   n - 1 candidate pairs. These are verified on the full shingle sets and grouped into connected components.
3. A star graph misses the edge between two members that are both dissimilar to its center. This only matters
   for buckets that span multiple components. Their members are compared exactly in bounded tiles
   (see :mod:`corpuslake.llm.set_tiles`), which emit only cross-component edges.

Two similar documents that share any bucket therefore end up in the same component, regardless of bucket size.
Texts are keyed by id and ``version`` (the text hash), so texts with a duplicate id are compared individually.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    min_by,
    row_number,
)

from corpuslake.llm.minhash import LshBanding, overlaps, shingle_sets
from corpuslake.llm.set_tiles import find_cross_component_links
from corpuslake.llm.texts import (
    chunked_udf,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from corpuslake.operators.graphs import connected_components
from corpuslake.operators.joins import lookup_join, salted_join
from corpuslake.runtime import materialize_as_table

_TEXT = ["doc_id", "version"]
_SRC = ["src", "src_version"]
_DST = ["dst", "dst_version"]


def _shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    return shingle_sets(texts, width).to_lists()


def _join_group_summary(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join rows to their group summary. Materializing the summary first lets Spark split skewed groups."""
    return df.join(materialize_as_table(summary), key)


def _link_to_group_centers(members: DataFrame, group: str) -> DataFrame:
    """Return each non-center text with its group's center (a text with the smallest ``doc_id``) as ``dst``."""
    centers = members.groupBy(group).agg(
        F.min("doc_id").alias("dst"),
        min_by("version", "doc_id").alias("dst_version"),
        F.max("doc_id").alias("last"),
    )
    joined = _join_group_summary(
        members, centers.filter("dst < last").drop("last"), group
    )
    return materialize_as_table(
        joined.filter("doc_id != dst OR version != dst_version")
    )


def _to_edges(center_links: DataFrame) -> DataFrame:
    return center_links.select(*_TEXT, *_DST).toDF(*_SRC, *_DST)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, components.withColumnRenamed("vertex", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Return the (``src``, ``dst``) pairs whose materialized texts meet ``similarity``. ``dst`` may be skewed."""
    text_pairs = salted_join(pairs, texts.toDF(*_DST, "other"), _DST).join(
        texts.toDF(*_SRC, "text"), _SRC
    )
    overlap_sizes = chunked_udf(
        partial(overlaps, width), "intersection bigint, union bigint"
    )("text", "other")
    meets_threshold = (
        col("intersection") * similarity.denominator
        >= col("union") * similarity.numerator
    )
    return materialize_as_table(
        with_struct_fields(text_pairs, overlap_sizes)
        .filter(meets_threshold)
        .select("src", "dst")
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    duplicates = _link_to_group_centers(sketches.select(*_TEXT, "digest"), "digest")
    representatives = sketches.join(duplicates, [*_TEXT, "digest"], "anti")
    members = _link_to_group_centers(
        representatives.select(*_TEXT, explode("buckets").alias("bucket")), "bucket"
    )
    candidates = materialize_as_table(_to_edges(members).distinct())

    candidate_keys = materialize_as_table(
        candidates.select(_SRC).union(candidates.select(_DST)).toDF(*_TEXT).distinct()
    )
    candidate_texts = materialize_as_table(
        lookup_join(texts, candidate_keys, _TEXT, "semi").distinct()
    )
    edges = _verify_candidate_pairs(
        candidates, candidate_texts, width, similarity
    ).union(_to_edges(duplicates).select("src", "dst"))
    components = materialize_as_table(connected_components(edges))

    labeled_members = materialize_as_table(
        _with_component(members.drop(*_DST), components)
    )
    mixed_buckets = (
        labeled_members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = materialize_as_table(
        _join_group_summary(labeled_members, mixed_buckets, "bucket")
        .select(*_TEXT, "component")
        .distinct()
    )
    shingle_udf = chunked_udf(partial(_shingle_lists, width), "array<bigint>")
    unresolved_shingles = candidate_texts.join(unresolved, _TEXT).select(
        "component", shingle_udf("text").alias("shingles")
    )
    if (
        unresolved.isEmpty()
        or (
            edges := find_cross_component_links(unresolved_shingles, similarity)
        ).isEmpty()
    ):
        return components
    return materialize_as_table(connected_components(edges.union(components)))


def near_duplicate_groups(
    documents: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at least ``similarity``;
    see :func:`~corpuslake.llm.minhash.shingle_sets`. There are no false positives. A pair exactly at the
    threshold shares no bucket with a probability of about ``miss_rate``, which drops sharply for closer pairs.

    Null or blank texts have no shingles and are never linked. Rows with a null key are excluded from matching
    and kept with a null component. Rows that share a key are treated as one document, which can be linked
    through any of their texts. Empty input returns no rows, and other columns are ignored.
    """
    if not (0 < similarity <= 1 and 0 < miss_rate < 1 and shingle_words > 0):
        raise ValueError(
            "similarity must be in (0, 1], miss_rate in (0, 1) and shingle_words positive"
        )
    texts = documents.select(
        col(key).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )
    texts = texts.select("doc_id", F.hash("text").alias("version"), "text")
    sketch_udf = chunked_udf(
        partial(LshBanding.for_similarity(similarity, miss_rate).sketch, shingle_words),
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )
    sketches = materialize_as_table(
        with_struct_fields(texts, sketch_udf("text")).drop("text")
    )
    keyed_sketches = sketches.filter("doc_id IS NOT NULL")
    null_key_sketches = sketches.filter("doc_id IS NULL")
    threshold = Fraction(similarity).limit_denominator(10_000)
    components = _find_components(
        texts, keyed_sketches.filter("n_shingles > 0"), shingle_words, threshold
    )
    labeled = _with_component(keyed_sketches, components).unionByName(
        null_key_sketches, allowMissingColumns=True
    )
    return labeled.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each :func:`near_duplicate_groups` group, with all its columns.

    If several rows share that key, the one whose text sorts first is kept. Rows with a null key are all kept.
    The lookup joins use only dropped or duplicate keys, and each task shuffles one row per duplicate key.
    """
    groups = near_duplicate_groups(
        documents,
        similarity=similarity,
        shingle_words=shingle_words,
        key=key,
        text=text,
    )
    key_counts = groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    affected_keys = materialize_as_table(key_counts.filter("NOT kept OR count > 1"))
    unaffected_rows = lookup_join(
        documents, affected_keys.select("doc_id").toDF(key), key, "anti"
    )
    duplicate_key_rows = lookup_join(
        documents, affected_keys.filter("kept").select("doc_id").toDF(key), key, "semi"
    )
    row_number_col = unique_column_name(documents, "number")
    window = Window.partitionBy(key).orderBy(asc_nulls_last(text))
    deduplicated = (
        duplicate_key_rows.withColumn(row_number_col, row_number().over(window))
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return unaffected_rows.union(deduplicated).to(documents.schema)
