"""Detect exact and fuzzy matches of benchmark items in training texts.

After its first word, an alignment's score increases only through *pairs*: two matched words that are adjacent or
one word apart in both the item and the text. The pairs a passage shares with an item therefore bound its score.

1. A first pass counts how often the benchmark's pairs occur in the corpus.
2. The rarer pairs in each part of an item are its *seeds*, which a second pass locates. All other pairs are assumed
   to occur in every passage, so pruning causes no false negatives. The counts only affect performance.
3. Smith-Waterman alignment verifies each candidate passage, allowing word substitutions, insertions and deletions.
4. Part scores are aggregated per text and item to measure how much of the whole item the text contains.

Texts are keyed by digest rather than id, so duplicate texts are aligned only once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    dense_rank,
    desc_nulls_last,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sha2,
    size,
    substring,
    unhex,
    when,
    xxhash64,
)

from corpuslake.llm.alignment import GAP, MATCH, MISMATCH, align
from corpuslake.llm.hashing import HashFilter, mix64
from corpuslake.llm.ragged import Ragged
from corpuslake.llm.tallies import count_values
from corpuslake.llm.texts import (
    chunked_udf,
    to_struct_array,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
    word_hashes,
)
from corpuslake.operators.joins import lookup_join
from corpuslake.runtime import materialize_as_table

# Longer items are split into parts of this many words with 50% overlap, which bounds the cost of each alignment.
PART_WORDS = 100

# The minimum edit penalty, and the maximum step between matched words that still increases the score.
_MIN_EDIT_PENALTY = -max(MISMATCH, GAP)
_MAX_STEP = 1 + (MATCH - 1) // _MIN_EDIT_PENALTY
# Fraction of a match's score credited to non-seed pairs. Higher values mean fewer seed hits but more alignments.
_GRANTED_SHARE = 2 / 3
_PAIRS_SCHEMA = "array<struct<pair: bigint, position: int, step: int>>"


def _word_hash_lists(texts: pa.Array) -> pa.Array:
    return word_hashes(texts).to_lists()


def _extract_word_pairs(
    words: Ragged, steps: range, wanted: HashFilter | None = None
) -> pa.Array:
    """Extract the word pairs at each distance in ``steps``. At step 0, a word is paired with itself."""
    values = words.values.view(np.uint64)
    left_hashes = mix64(values)
    hashes = (
        np.column_stack([left_hashes + np.roll(values, -step) for step in steps])
        .ravel()
        .view(np.int64)
    )
    indices = (
        np.flatnonzero(wanted.may_hold(hashes)) if wanted else np.arange(len(hashes))
    )
    starts = indices // len(steps)
    step = indices % len(steps) + steps.start
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    valid = starts + step < words.offsets[row_indices + 1]
    positions = (starts - words.offsets[row_indices]).astype(np.int32)
    pairs = to_struct_array(
        pair=hashes[indices[valid]],
        position=positions[valid],
        step=step[valid].astype(np.int32),
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts[valid], words.offsets), pa.int32()), pairs
    )


def _extract_part_pairs(steps: range, words: pa.Array) -> pa.Array:
    return _extract_word_pairs(Ragged.of_lists(words), steps)


def _extract_text_pairs(steps: range, wanted: HashFilter, texts: pa.Array) -> pa.Array:
    return _extract_word_pairs(word_hashes(texts), steps, wanted)


def _pair_hashes(steps: range, wanted: HashFilter, texts: pa.Array) -> pa.Array:
    return _extract_text_pairs(steps, wanted, texts).flatten().field("pair")


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split items into parts with columns ``item_id``, ``item`` (hash), ``start``, ``words`` and ``part`` (hash)."""
    words = chunked_udf(_word_hash_lists, "array<bigint>")(sanitize_text("text"))
    items = benchmark.select("item_id", words.alias("words")).filter("size(words) > 0")
    last_start = greatest(size("words") - PART_WORDS, lit(0))
    stride = PART_WORDS // 2
    starts = explode(sequence(lit(0), last_start + stride - 1, lit(stride)))
    parts = items.withColumn("item", xxhash64("words")).withColumn("start", starts)
    parts = parts.withColumn(
        "words", F.slice("words", least("start", last_start) + 1, PART_WORDS)
    )
    return materialize_as_table(parts.withColumn("part", xxhash64("words")))


def _distinct_parts(
    item_parts: DataFrame, min_score: float, verbatim_below: int
) -> DataFrame:
    """Return each distinct ``part`` with its ``words``, match threshold ``min_points`` and lowest-id source item."""
    first_item = expr("min(struct(item_id IS NULL, item_id, item)) AS least")
    max_points = MATCH * size("words")
    threshold = when(size("words") < verbatim_below, 1.0).otherwise(min_score)
    min_points = ceil(threshold * max_points - 1e-9).alias("min_points")
    parts = item_parts.groupBy("part", "words").agg(first_item)
    return materialize_as_table(
        parts.select("part", "words", min_points, "least.item_id", "least.item")
    )


def _select_seeds(parts: DataFrame, texts: DataFrame, steps: range) -> DataFrame:
    """Select each part's seed pairs, skipping the start positions whose pairs are most frequent in the corpus.

    A match spans at most ``reach`` words, contains a seed, and scores at least ``needed`` points from seeds.
    """
    part_pairs = chunked_udf(partial(_extract_part_pairs, steps), _PAIRS_SCHEMA)(
        "words"
    ).alias("pairs")
    pairs = parts.select(
        "part", size("words").alias("length"), "min_points", part_pairs
    )
    pairs = pairs.select("part", "length", "min_points", inline("pairs"))
    pairs = materialize_as_table(pairs.filter(f"step > 0 OR min_points <= {MATCH}"))
    counts = count_values(
        texts.select("text"),
        partial(_pair_hashes, steps, HashFilter.of(pairs.select("pair"))),
        "bigint",
    )
    pair_counts = pairs.join(counts.toDF("pair", "n"), "pair", "left")
    pair_counts = pair_counts.withColumn(
        "uses", F.sum("n").over(Window.partitionBy("part", "position"))
    )
    rank = dense_rank().over(
        Window.partitionBy("part").orderBy(desc_nulls_last("uses"), "position")
    )
    num_skipped = floor(
        _GRANTED_SHARE * greatest(col("min_points") - MATCH, lit(0)) / MATCH
    )
    seeds = pair_counts.withColumns({"rank": rank, "granted": num_skipped}).filter(
        "rank > granted"
    )
    return materialize_as_table(
        seeds.selectExpr(
            "pair",
            "part",
            "position AS in_part",
            "step AS step_in_part",
            f"min_points - {MATCH} * (granted + 1) AS needed",
            f"int(length + ({MATCH} * length - min_points) DIV {_MIN_EDIT_PENALTY}) AS reach",
        )
    )


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, steps: range
) -> DataFrame:
    """Find passages with enough seed hits to match a ``part``. They overlap by 50%, so any match fits in one."""
    pairs_udf = chunked_udf(
        partial(_extract_text_pairs, steps, HashFilter.of(seeds.select("pair"))),
        _PAIRS_SCHEMA,
    )
    hits = materialize_as_table(
        texts.withColumn("pairs", pairs_udf("text")).select("digest", inline("pairs"))
    )
    zone = expr(
        "explode(sequence(int(greatest(position DIV reach - 1, 0)), int(position DIV reach)))"
    )
    gain = MATCH - _MIN_EDIT_PENALTY * (greatest("step", "step_in_part") - 1)
    group_keys = ["digest", "part", "zone", "reach", "needed"]
    zone_hits = lookup_join(hits, seeds, "pair").withColumn("zone", zone)
    gains = zone_hits.groupBy(*group_keys, "in_part").agg(F.max(gain).alias("gain"))
    zones = (
        gains.groupBy(*group_keys)
        .agg(F.sum("gain").alias("gain"))
        .filter("gain >= needed")
    )
    bounds = expr("struct(part, zone * reach AS first, (zone + 2) * reach AS last)")
    spans = materialize_as_table(
        zones.groupBy("digest").agg(collect_set(bounds).alias("bounds"))
    )
    candidates = (
        lookup_join(texts, spans.select("digest"), "digest", "semi")
        .distinct()
        .join(spans, "digest")
    )
    tokenized = candidates.select(
        "digest",
        "bounds",
        chunked_udf(_word_hash_lists, "array<bigint>")("text").alias("words"),
    )
    passages = tokenized.select("digest", "words", inline("bounds")).selectExpr(
        "digest", "part", "first", "slice(words, first + 1, last - first) AS passage"
    )
    return materialize_as_table(passages)


def _with_item_scores(matches: DataFrame, item_parts: DataFrame) -> DataFrame:
    """Return the best match per text and ``item`` with the item's mean part score, counting unmatched parts as 0."""
    best_match = expr(
        "min_by(struct(score, first_word, last_word), struct(-score, first_word, last_word)) AS best"
    )
    items = matches.groupBy("digest", "item_id", "item").agg(best_match)
    parts = lookup_join(
        materialize_as_table(items),
        item_parts.select("item", "start", "part").distinct(),
        "item",
    )
    scored = parts.join(
        matches.groupBy("digest", "part").agg(F.max("score").alias("score")),
        ["digest", "part"],
        "left",
    )
    # Use decimals so that the result does not depend on summation order.
    mean_score = expr(
        "double(avg(CAST(coalesce(score, 0) AS DECIMAL(18, 17)))) AS item_score"
    )
    return (
        scored.groupBy(items.columns)
        .agg(mean_score)
        .select("digest", "item_id", "best.*", "item_score")
    )


def wordless_items(benchmark: DataFrame) -> DataFrame:
    """Return the benchmark rows that can never match because their ``text`` has no letters or digits."""
    return benchmark.filter(
        size(chunked_udf(_word_hash_lists, "array<bigint>")(sanitize_text("text"))) == 0
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_score: float = 0.5,
    verbatim_below: int = 6,
    text: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and each flagged document's best match in ``benchmark`` (``item_id``, ``text``).

    Matching ignores case and punctuation, and scripts without spaces are compared character by character. ``score``
    is the alignment score relative to a verbatim match of the item, or of one part of a long item. For example,
    half of an item scores 0.5, as does a whole item with every third word replaced. A match must reach
    ``min_score``, or be verbatim if the item has fewer than ``verbatim_below`` words. ``first_word`` and
    ``last_word`` give its 1-based position. ``item_score`` is the mean score over all of the item's parts, counting
    unmatched parts as 0, which distinguishes a partial match of a long item from a full one.
    Flags and scores equal those from aligning every text with every part, however the edits are distributed.

    Ties go to the highest ``item_score``, then the lowest ``item_id``. Null and empty texts are never flagged, and
    unflagged rows have null match columns. Every item is checked, with or without an id, except those returned by
    :func:`wordless_items`. Duplicate rows get the same result, and an empty benchmark flags nothing.
    The six new columns overwrite any of the same name, and all others pass through.
    """
    if not (0 < min_score <= 1 and verbatim_below <= PART_WORDS):
        raise ValueError(
            f"min_score must be in (0, 1], and verbatim_below at most {PART_WORDS}"
        )
    item_parts = _split_benchmark_items(benchmark)
    parts = _distinct_parts(item_parts, min_score, verbatim_below)
    texts = documents.select(sanitize_text(text).alias("text")).withColumn(
        "digest", _digest(col("text"))
    )
    # Search for single words (step 0) only if one word is enough to match some part.
    steps = range(
        1 if parts.filter(col("min_points") <= MATCH).isEmpty() else 0, _MAX_STEP + 1
    )

    candidates = lookup_join(
        _find_candidate_passages(texts, _select_seeds(parts, texts, steps), steps),
        parts,
        "part",
    )
    aligned = with_struct_fields(
        candidates,
        chunked_udf(align, "points int, start int, end int", 1 << 16)(
            "words", "passage"
        ),
    )
    matches = aligned.filter("points >= min_points").selectExpr(
        "digest",
        "part",
        "item_id",
        "item",
        f"points / ({MATCH} * size(words)) AS score",
        "first + start + 1 AS first_word",
        "first + end AS last_word",
    )
    digest_col = unique_column_name(documents, "digest")
    match_col = unique_column_name(documents, "copy")
    best_match = expr(
        "min_by(struct(true AS contaminated, item_id, score, first_word, last_word, item_score),"
        " struct(-score, -item_score, item_id IS NULL, item_id, first_word, last_word))"
    )
    by_digest = _with_item_scores(materialize_as_table(matches), item_parts).groupBy(
        col("digest").alias(digest_col)
    )
    best_matches = materialize_as_table(by_digest.agg(best_match.alias(match_col)))
    keyed_docs = documents.withColumn(digest_col, _digest(sanitize_text(text)))
    flagged = with_struct_fields(
        lookup_join(keyed_docs, best_matches, digest_col, "left"), col(match_col)
    )
    return flagged.withColumn("contaminated", col(match_col).isNotNull()).drop(
        digest_col, match_col
    )
