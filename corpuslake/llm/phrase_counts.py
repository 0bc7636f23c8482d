"""Exact counts of all frequent phrases in a corpus, shuffled as counting quotient filters instead of rows.

1. Count words and assign ids to the frequent ones. A phrase cannot be more frequent than its rarest word, so
   infrequent words act as phrase boundaries, like punctuation. Word ids are specific to each document group.
2. Each task counts the word id n-grams in its texts and emits one filter per fingerprint range.
3. Merge the filters of each range. Fingerprints are uniform and a phrase takes one slot per filter regardless of
   frequency, so no group, text or phrase causes skew. Frequent fingerprints are decoded back into words.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from corpuslake.functions.arrays import to_lists, to_numpy
from corpuslake.llm.quotient_filter import (
    CountingFilter,
    FingerprintCounts,
    FingerprintCodec,
)
from corpuslake.llm.ragged import Ragged
from corpuslake.llm.texts import CHUNK_BYTES, sanitize_text, translate
from corpuslake.llm.workers import Batches, map_batches, coalesce_batches, split_batch
from corpuslake.operators.joins import lookup_join, salted_join
from corpuslake.operators.ordering import number_rows
from corpuslake.runtime import materialize_as_table, parallelism

# Phrase boundary characters. All are normalized to a period, and tabs to spaces.
_BREAK_CHARS = ".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{_BREAK_CHARS}".encode(),
    f"{ascii_lowercase} {'.' * len(_BREAK_CHARS)}".encode(),
)
_WORD_SEPARATOR_PATTERN = re.compile(f"[ \t{_BREAK_CHARS}]".encode())

_WORDS_AT_ONCE, _SENT_AT_ONCE = 1 << 21, 1 << 16
_MAX_BROADCAST_ENTRY_LENGTH = 64
_FILTER_KEY_FIELDS = {"length": pa.int32(), "shard": pa.int64(), "lane": pa.int64()}
_FILTER_SCHEMA = pa.schema(_FILTER_KEY_FIELDS | {"filter": CountingFilter.ARROW_TYPE})


@dataclass(frozen=True)
class MemoryLimits:
    """Memory limits. They affect how the work is partitioned, never the resulting counts.

    The ``broadcast_words`` most frequent words are broadcast, and the rest are joined to the texts that contain
    them. A task sorts or merges about ``slots`` n-grams at a time and splits them into at most ``2 ** fan_bits``
    filters. A corpus that needs more ranges is merged in multiple stages, so that filters stay full.
    """

    broadcast_words: int = 1_000_000
    slots: int = 1 << 21
    fan_bits: int = 11


def _extract_entries(texts: pa.RecordBatch) -> Batches:
    """Yield each word in order as its ``row`` index and ``entry``: ``"<word> <group>"``, or null at a phrase boundary.

    Every text must end in a boundary. Texts are read in windows that never split a word, regardless of its length.
    """
    content, start = Ragged.of_bytes(texts["text"]), 0
    while start < len(content.values):
        end = _WORD_SEPARATOR_PATTERN.search(
            content.values, min(start + CHUNK_BYTES, len(content.values) - 1)
        ).end()
        window = Ragged(
            translate(content.values[start:end], _NORMALIZATION_TABLE),
            np.clip(content.offsets, start, end) - start,
        )
        words = pc.split_pattern(
            pc.replace_substring(window.to_binary().view(pa.string()), ".", " . "), " "
        )
        tokens = pa.record_batch(
            {"row": words.value_parent_indices(), "word": words.flatten()}
        )
        row_indices, words = tokens.filter(pc.not_equal(tokens["word"], "")).columns
        groups = (
            texts["group"]
            .cast(pa.string())
            .take(pc.if_else(pc.equal(words, "."), None, row_indices))
        )
        yield pa.record_batch(
            {
                "row": row_indices,
                "entry": pc.binary_join_element_wise(words, groups, " "),
            }
        )
        start = end


def _count_entries(batches: Batches) -> Batches:
    for words in coalesce_batches(
        (
            chunk.select(["entry"])
            for batch in batches
            for chunk in _extract_entries(batch)
        ),
        _WORDS_AT_ONCE,
    ):
        yield from split_batch(
            pa.record_batch(
                words[0].value_counts().flatten(), ["entry", "n"]
            ).drop_null(),
            _SENT_AT_ONCE,
        )


def _extract_non_broadcast_entries(common: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        for words in coalesce_batches(_extract_entries(batch), _WORDS_AT_ONCE):
            non_broadcast = words.filter(
                pc.invert(pc.is_in(words["entry"], common.value.field("entry")))
            ).drop_null()
            text_entries = pa.record_batch(
                {
                    "hash": batch["hash"].take(non_broadcast["row"]),
                    "entry": non_broadcast["entry"],
                }
            )
            yield from split_batch(text_entries, _SENT_AT_ONCE)


def _with_vocabulary(
    texts: DataFrame, vocabulary: DataFrame, max_broadcast_words: int
) -> tuple[DataFrame, Broadcast]:
    """Return the texts with their non-broadcast entries as ``others``, and a broadcast of the most frequent entries."""
    entry_struct = struct("entry", "id")
    is_common = (col("id") <= max_broadcast_words) & (
        octet_length("entry") <= _MAX_BROADCAST_ENTRY_LENGTH
    )
    common_table = vocabulary.where(is_common).select("entry", "id").toArrow()
    common = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in common_table.columns],
        common_table.column_names,
    )
    common = texts.sparkSession.sparkContext.broadcast(common)
    non_broadcast = vocabulary.where(~is_common)
    if non_broadcast.isEmpty():
        return (
            texts.withColumn(
                "others", lit(None).cast("array<struct<entry: string, id: bigint>>")
            ),
            common,
        )
    # Hash collisions are harmless: colliding texts just receive each other's entries as well.
    texts = texts.withColumn("hash", xxhash64("group", "text"))
    lookup_keys = map_batches(
        texts,
        partial(_extract_non_broadcast_entries, common),
        "hash bigint, entry string",
    ).distinct()
    matched_entries = lookup_join(
        materialize_as_table(lookup_keys), non_broadcast.select("entry", "id"), "entry"
    )
    matched_entries = materialize_as_table(
        matched_entries.groupBy("hash").agg(collect_list(entry_struct).alias("others"))
    )
    return lookup_join(texts, matched_entries, "hash", "left"), common


def _encode_word_ids(common: pa.StructArray, batches: Batches) -> Batches:
    """Yield the ids of all words in order, using 0 for phrase boundaries and infrequent words."""
    for batch in batches:
        vocabulary = pa.concat_arrays(
            [common, batch["others"].flatten().cast(common.type)]
        )
        for words in coalesce_batches(_extract_entries(batch), _WORDS_AT_ONCE):
            indices = pc.index_in(words["entry"], vocabulary.field("entry"))
            yield pa.record_batch(
                {"id": vocabulary.field("id").take(indices).fill_null(0)}
            )


def _overlapping_chunks(ids: Batches, size: int, overlap: int) -> Iterator[np.ndarray]:
    """Yield chunks of about ``size`` ids, each prefixed with the last ``overlap`` ids of the previous chunk."""
    prefix = np.zeros(overlap, np.int64)
    for part in coalesce_batches(
        (part for batch in ids for part in split_batch(batch, size)), size
    ):
        chunk = np.concatenate([prefix, to_numpy(part[0])])
        prefix = chunk[-overlap:].copy()
        yield chunk


@dataclass(frozen=True)
class _FilterMerger:
    """Builds filters and merges them into ``2 ** bits`` final fingerprint shards per n-gram length.

    An intermediate shard is merged in one *lane* (sub-partition) per final shard it covers, to balance the merges.
    """

    max_words: int
    id_bits: int
    bits: int
    limits: MemoryLimits

    def _coding(self, length: int) -> FingerprintCodec:
        return FingerprintCodec(length, self.id_bits, self.bits)

    def _dealt(
        self, counts: FingerprintCounts, depth: int, length: int, shard: int, lane: int
    ) -> pa.RecordBatch:
        split_bits = min(self.limits.fan_bits, self.bits - depth)
        lane %= 1 << self.bits - depth - split_bits
        filters = (
            {
                "length": length,
                "shard": shard << split_bits | prefix,
                "lane": lane,
                "filter": vars(counting_filter),
            }
            for prefix, counting_filter in counts.split(split_bits)
        )
        return pa.RecordBatch.from_pylist(list(filters), _FILTER_SCHEMA)

    def count(self, common: Broadcast, batches: Batches) -> Batches:
        """Count the n-grams in a task's texts and yield them as filters."""
        overlap = self.max_words - 1
        # Seed with the partition id so that a retried task assigns each chunk to the same lane.
        rng = random.Random(TaskContext.get().partitionId())
        for ids in _overlapping_chunks(
            _encode_word_ids(common.value, batches), self.limits.slots, overlap
        ):
            lane = rng.getrandbits(self.bits)
            # Each n-gram is counted in the chunk that contains its last word.
            id_columns, is_valid = [ids[overlap:]], ids[overlap:] > 0
            for length in range(2, self.max_words + 1):
                id_columns.insert(0, ids[overlap + 1 - length : 1 - length])
                is_valid &= id_columns[0] > 0
                codec = self._coding(length)
                fingerprints = codec.fingerprints(
                    [column[is_valid] for column in id_columns]
                )
                yield self._dealt(
                    FingerprintCounts.of(codec.widths, fingerprints), 0, length, 0, lane
                )

    def merge_and_split(self, depth: int, filters: pa.Table) -> pa.Table:
        """Merge one lane's filters for a shard with a ``depth``-bit prefix, then split them into narrower shards."""
        filter_key = (filters[name][0].as_py() for name in _FILTER_KEY_FIELDS)
        return pa.Table.from_batches(
            [self._dealt(_merge_filters(filters["filter"]), depth, *filter_key)]
        )

    def frequent(self, min_count: int, filters: pa.Table) -> pa.Table:
        """Merge all filters of a final shard and return the ``ids`` and ``occurrences`` of its frequent n-grams."""
        counts = _merge_filters(filters["filter"])
        codec = self._coding(filters["length"][0].as_py())
        is_frequent = counts.counts >= min_count
        fingerprints = counts.fingerprints[:, is_frequent]
        fingerprints[0] |= np.uint64(filters["shard"][0].as_py() << counts.widths[0])
        return pa.table(
            {
                "ids": to_lists(codec.keys(fingerprints)),
                "occurrences": counts.counts[is_frequent],
            }
        )


def _merge_filters(filters: Iterable[pa.StructScalar]) -> FingerprintCounts:
    return FingerprintCounts.merged(
        CountingFilter(**filter_struct.as_py()) for filter_struct in filters
    )


def _find_frequent_ngrams(
    texts: DataFrame, common: Broadcast, merger: _FilterMerger, min_count: int
) -> DataFrame:
    schema = from_arrow_schema(_FILTER_SCHEMA)
    n_tasks = max(parallelism(texts.sparkSession), 1 << merger.bits >> 1)

    def apply_merge_stage(
        filters: DataFrame, depth: int, merge: partial, output_schema: object
    ) -> DataFrame:
        # Merges are equally sized, so round-robin assignment balances tasks better than hash partitioning.
        task_id = expr(
            f"int((shiftleft(shard, {merger.bits - depth}) + lane) % {n_tasks})"
        )
        partitioned = filters.withColumn("task", task_id).repartitionById(
            n_tasks, "task"
        )
        return partitioned.groupBy("task", *_FILTER_KEY_FIELDS).applyInArrow(
            lambda table: merge(table), output_schema
        )

    filters = map_batches(texts, partial(merger.count, common), schema)
    for depth in range(merger.limits.fan_bits, merger.bits, merger.limits.fan_bits):
        filters = apply_merge_stage(
            filters, depth, partial(merger.merge_and_split, depth), schema
        )
    return apply_merge_stage(
        filters,
        merger.bits,
        partial(merger.frequent, min_count),
        "ids array<bigint>, occurrences bigint",
    )


def count_phrases(
    documents: DataFrame,
    *,
    min_count: int = 30,
    max_words: int = 4,
    group: str | None = None,
    text: str = "text",
    limits: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Count phrases of 1 to ``max_words`` words seen at least ``min_count`` times in a group of materialized documents.

    Returns ``group``, ``words``, ``occurrences`` (including overlapping ones) and the group's ``total`` word count.
    ASCII letters are lowercased. Spaces and tabs delimit words; line breaks and any of ``.,;:!?`` delimit phrases.
    ``group`` names the grouping column; if it is omitted or its value is null, the group is the empty string.

    Null and empty texts have no words, long texts are read in full using bounded windows, and duplicate rows
    are each counted. Empty input returns no rows, and other columns are ignored.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    group_col = sanitize_text(group) if group else lit("")
    texts = documents.select(
        group_col.alias("group"), concat(sanitize_text(text), lit("\n")).alias("text")
    )
    counts = (
        map_batches(texts, _count_entries, "entry string, n bigint")
        .groupBy("entry")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize_as_table(
        counts.withColumn("group", expr("substring(entry, instr(entry, ' ') + 1)"))
    )
    totals = materialize_as_table(
        counts.groupBy("group").agg(F.sum("n").alias("total"))
    )

    frequent_words = lookup_join(
        counts.where(col("n") >= min_count), totals, "group"
    ).withColumn("rarity", -col("n"))
    vocabulary = materialize_as_table(
        number_rows(frequent_words, ["rarity", "entry"], "id").drop("rarity")
    )
    n_ids, n_occurrences = vocabulary.selectExpr(
        "count(*)", "coalesce(sum(n), 0)"
    ).first()
    merger = _FilterMerger(
        max_words,
        max(n_ids.bit_length(), 1),
        (n_occurrences // limits.slots).bit_length(),
        limits,
    )
    ngrams = _find_frequent_ngrams(
        *_with_vocabulary(texts, vocabulary, limits.broadcast_words), merger, min_count
    )

    words = vocabulary.selectExpr(
        "id", "group", "total", "n", "substring_index(entry, ' ', 1) AS word"
    )
    exploded = materialize_as_table(ngrams).select(
        "*", posexplode("ids").alias("place", "id")
    )
    ordered_words = expr("sort_array(collect_list(struct(place, word))).word AS words")
    phrases = (
        salted_join(exploded, words.drop("n"), ["id"])
        .groupBy("ids", "group", "occurrences", "total")
        .agg(ordered_words)
    )
    unigrams = words.selectExpr(
        "group", "array(word) AS words", "n AS occurrences", "total"
    )
    return unigrams.unionByName(phrases.drop("ids"))
