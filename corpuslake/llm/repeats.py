"""Exact substring deduplication of a corpus using a distributed suffix sort.

1. Split each text into segments (see :mod:`corpuslake.llm.segments`) and count their anchors.
   A segment with a unique anchor cannot contain a repeat, so only hashes are shuffled for most of the corpus.
2. Suffix-sort the remaining segments within each task. This resolves all but the first local copy of a
   window, so even a passage found in a third of the corpus is shuffled once per task, not once per document.
3. Shuffle the unresolved segments by key and suffix-sort them again in bounded batches of consecutive keys.
4. Group the repeated spans by document and remove them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, length, struct
from pyspark.sql.pandas.types import from_arrow_schema

from corpuslake.llm.hashing import HashFilter, hash_spans
from corpuslake.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from corpuslake.llm.segments import (
    SEGMENT_SCHEMA,
    SortedSegments,
    anchor_length,
    extract_spans,
    find_segments,
    merge_repeats,
    merge_spans,
)
from corpuslake.llm.texts import (
    chunked_udf,
    chunks,
    to_struct_array,
    unique_column_name,
    with_struct_fields,
)
from corpuslake.llm.workers import Batches, map_batches, coalesce_batches, split_batch
from corpuslake.operators.joins import shuffle_partitions
from corpuslake.runtime import materialize_as_table

_DOCUMENT_KEY = ["doc_id", "version"]
# One anchor occurrence. "place" packs the anchor's offset and the segment's byte lengths before and after that offset.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("hash", "<u4"),
        ("place", "<i8"),
        ("weight", "<i4"),
        ("doc_id", "<i8"),
        ("version", "<i4"),
    ]
)
_RESULT_SCHEMA = "kept binary, removed array<struct<start: int, end: int>>"

_TEXT_BYTES_PER_BUCKET = 16 << 20
_OCCURRENCE_BATCH_SIZE = 1 << 18
_COMBINED_BYTES = 16 << 20
_SORTED_BYTES = 1 << 20
_MAX_WINDOW_BYTES = 4096


def _find_repeated_anchors(bucket: pa.Table) -> pa.Table:
    """Return a bucket's occurrences of repeated anchors, with the key and count set on one row per anchor."""
    occurrences = Ragged.of_bytes(bucket["sightings"].combine_chunks()).values.view(
        _OCCURRENCE_DTYPE
    )
    _, first_indices, inverse = np.unique(
        occurrences["hash"], return_index=True, return_inverse=True
    )
    counts = np.bincount(inverse, occurrences["weight"]).astype(np.int64)[inverse]
    indices = np.flatnonzero((counts > 1) | (occurrences["weight"] == 0))
    keys = bucket["bucket"][0].as_py() << 32 | occurrences["hash"][indices].astype(
        np.int64
    )
    is_duplicate = first_indices[inverse[indices]] != indices
    count_columns = {
        "key": pa.array(keys, mask=is_duplicate),
        "count": pa.array(counts[indices], mask=is_duplicate),
    }
    return pa.table(
        {name: occurrences[name][indices] for name in (*_DOCUMENT_KEY, "place")}
        | count_columns
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side deduplication steps for a given window length and number of anchor-counting buckets."""

    window: int
    buckets: int

    @property
    def rows_per_sort(self) -> int:
        return _SORTED_BYTES // self.window

    def _keys(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Pack each anchor's bucket and 32 hash bits into a key. Collisions only cause anchors to be sorted together."""
        hashes = hash_spans(data, anchors, anchors + anchor_length(self.window))
        return (hashes % (self.buckets << 32)).view(np.int64)

    def _sightings(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        texts = Ragged.of_bytes(documents["bytes"])
        starts, anchors, ends = find_segments(texts, self.window)
        doc_indices = np.searchsorted(texts.offsets, anchors, "right") - 1
        keys = self._keys(texts.values, anchors)
        occurrences = np.zeros(len(anchors), _OCCURRENCE_DTYPE)
        occurrences["hash"] = keys.astype(np.uint32)
        occurrences["place"] = (
            (anchors - texts.offsets[doc_indices]) << 32
            | (anchors - starts) << 16
            | (ends - anchors)
        )
        for name in _DOCUMENT_KEY:
            occurrences[name] = documents[name].to_numpy()[doc_indices]
        return pa.record_batch(
            {
                "key": keys,
                "sighting": Ragged(occurrences, np.arange(len(keys) + 1)).to_binary(),
            }
        )

    def sight_anchors(self, batches: Batches) -> Batches:
        """Yield all anchor occurrences, packed by bucket.

        Counts are pre-aggregated: one occurrence of each anchor goes to its hash bucket, weighted by the
        local count. The rest are known repeats, so they get zero weight and are spread evenly across buckets.
        """
        occurrence_batches = (
            self._sightings(batch[chunk])
            for batch in batches
            for chunk in chunks(batch["bytes"])
        )
        for group in coalesce_batches(occurrence_batches, _OCCURRENCE_BATCH_SIZE):
            keys = group["key"].to_numpy()
            occurrences = (
                Ragged.of_bytes(group["sighting"]).values.view(_OCCURRENCE_DTYPE).copy()
            )
            _, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            bucket = (occurrences["version"] + occurrences["doc_id"]) % self.buckets
            bucket[first_indices], occurrences["weight"][first_indices] = (
                keys[first_indices] >> 32,
                counts,
            )
            order = np.argsort(bucket, kind="stable")
            bucket_offsets = run_offsets(bucket[order])
            packed = Ragged(occurrences.take(order), bucket_offsets).to_binary()
            yield pa.record_batch(
                {"bucket": bucket[order[bucket_offsets[:-1]]], "sightings": packed}
            )

    def _segments(self, batches: Batches) -> Batches:
        for batch in batches:
            texts = Ragged.of_bytes(batch["bytes"])
            locations = Ragged.of_lists(batch["places"])
            location_batch = pa.record_batch(
                {"owner": locations.owners, "place": locations.values}
            )
            for chunk in split_batch(location_batch, self.rows_per_sort):
                doc_indices, location = (column.to_numpy() for column in chunk.columns)
                anchor = location >> 32
                doc_offset = texts.offsets[doc_indices]
                start = anchor - (location >> 16 & 0xFFFF)
                end = anchor + (location & 0xFFFF)
                doc_columns = [batch[name].take(doc_indices) for name in _DOCUMENT_KEY]
                keys = self._keys(texts.values, doc_offset + anchor)
                content = extract_spans(
                    texts.values, doc_offset + start, doc_offset + end
                )
                yield pa.record_batch(
                    [keys, *doc_columns, start, anchor, end, content], SEGMENT_SCHEMA
                )

    def sort_locally(self, frequent_keys: HashFilter, batches: Batches) -> Batches:
        """Yield local repeats and unresolved segments, given documents and the locations of their repeated anchors."""
        for segments in coalesce_batches(
            self._segments(batches), _COMBINED_BYTES // self.window
        ):
            repeats = []
            for chunk in split_batch(segments.sort_by("key"), self.rows_per_sort):
                sorted_segments = SortedSegments.of(chunk, self.window)
                repeats.append(sorted_segments.repeats())
                yield sorted_segments.undecided(
                    frequent_keys.may_hold(sorted_segments.rows["key"].to_numpy())
                )
            yield merge_repeats(pa.concat_batches(repeats))

    def sort_globally(self, batches: Batches) -> Batches:
        """Yield all repeats from rows sorted by key.

        When a key spans multiple sort batches, only segments with a first-seen window are carried over.
        """
        buffer, num_pending = [], 0
        for batch in batches:
            yield batch.filter(batch["bytes"].is_null())
            for chunk in split_batch(
                batch.filter(batch["bytes"].is_valid()), self.rows_per_sort // 4
            ):
                buffer.append(chunk)
                num_pending += len(chunk)
                if num_pending >= max(self.rows_per_sort, len(buffer[0])):
                    sorted_segments = SortedSegments.of(
                        pa.concat_batches(buffer), self.window
                    )
                    yield sorted_segments.repeats()
                    keys = sorted_segments.rows["key"].to_numpy()
                    buffer = [
                        sorted_segments.rows.filter(
                            (keys == keys[-1]) & sorted_segments.fresh.any(axis=1)
                        )
                    ]
                    num_pending = 0
        if num_pending:
            yield SortedSegments.of(pa.concat_batches(buffer), self.window).repeats()


def _remove_spans(
    whole_characters: bool, content: pa.Array, repeats: pa.Array
) -> pa.Array:
    """Merge and remove each text's sorted spans, which are encoded as ``start << 32 | end``."""
    texts = Ragged.of_bytes(content)
    spans = Ragged.of_lists(repeats)
    first_indices, ends = merge_spans(
        spans.owners, spans.values >> 32, spans.values & 0xFFFFFFFF
    )
    doc_indices = spans.owners[first_indices]
    starts, ends = (
        texts.offsets[doc_indices] + (spans.values[first_indices] >> 32),
        texts.offsets[doc_indices] + ends,
    )
    if whole_characters:
        is_continuation_byte = np.append(texts.values & 0xC0 == 0x80, False)
        is_continuation_byte[texts.offsets] = False
        for _ in range(3):
            starts, ends = (
                starts + is_continuation_byte[starts],
                ends - is_continuation_byte[ends],
            )
        doc_indices, starts, ends = (
            values[starts < ends] for values in (doc_indices, starts, ends)
        )

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.values)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    kept_bytes = Ragged(
        texts.values[keep_mask],
        texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    start, end = (
        (values - texts.offsets[doc_indices]).astype(np.int32)
        for values in (starts, ends)
    )
    removed_spans = pa.ListArray.from_arrays(
        pa.array(span_offsets, pa.int32()), to_struct_array(start=start, end=end)
    )
    return to_struct_array(kept=kept_bytes.to_binary(), removed=removed_spans)


def _join_document_aggregates(
    corpus: DataFrame, matches: DataFrame, agg_expr: Column
) -> DataFrame:
    """Aggregate ``matches`` by document and left-join the result to the corpus.

    Grouping by a struct forces a separate shuffle on each side of the join. Adaptive query execution
    needs this to split the skewed partition created by a heavily duplicated row.
    """
    aggregates = matches.groupBy(struct(*_DOCUMENT_KEY).alias("document")).agg(agg_expr)
    return corpus.join(
        aggregates.select("document.*", aggregates.columns[-1]), _DOCUMENT_KEY, "left"
    )


def remove_repeats(
    documents: DataFrame,
    *,
    window: int = 100,
    whole_characters: bool = False,
    frequent_from: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by the integer document ``key``, then by offset. Substrings may overlap but never
    cross documents, and are matched against the original input. Adds ``removed``, the maximal removed
    spans as UTF-8 byte offsets (``start``, ``end``), and ``kept``, the remaining bytes. With
    ``whole_characters``, partially covered characters are preserved so that ``kept`` is valid text.
    Anchors occurring at least ``frequent_from`` times are spread across tasks; this does not change the result.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with a null key are
    excluded from matching and keep their full text. Duplicate rows count as one document and get the same
    result; different texts with the same key are ordered by hash. Empty input produces empty output.
    Existing ``kept`` or ``removed`` columns are replaced, and all other columns pass through.
    """
    if not 1 <= window <= _MAX_WINDOW_BYTES:
        raise ValueError(f"window must be between 1 and {_MAX_WINDOW_BYTES} bytes")
    content = col(text).cast("string").cast("binary")
    passthrough = documents.drop(text)
    corpus = documents.select(
        col(key).cast("bigint").alias("doc_id"),
        F.hash(content).alias("version"),
        content.alias("bytes"),
        struct(passthrough["*"]).alias("others"),
    )

    total_bytes = corpus.agg(F.sum(length("bytes"))).first()[0] or 0
    finder = _RepeatFinder(
        window,
        max(
            4 * shuffle_partitions(documents.sparkSession),
            total_bytes // _TEXT_BYTES_PER_BUCKET,
        ),
    )
    keyed_docs = corpus.drop("others").where("doc_id IS NOT NULL")
    buckets = map_batches(
        keyed_docs, finder.sight_anchors, "bucket bigint, sightings binary"
    ).groupBy("bucket")
    anchors = materialize_as_table(
        buckets.applyInArrow(
            _find_repeated_anchors,
            "doc_id bigint, version int, place bigint, key bigint, count bigint",
        )
    )
    frequent_keys = HashFilter.of(
        anchors.where(col("count") >= frequent_from).select("key")
    )

    # Both joins use the full corpus as their left side so that Spark reuses a single shuffle.
    docs_with_anchors = _join_document_aggregates(
        corpus, anchors, collect_set("place").alias("places")
    )
    schema = from_arrow_schema(SEGMENT_SCHEMA)
    local_results = map_batches(
        docs_with_anchors, partial(finder.sort_locally, frequent_keys), schema
    )
    repeats = map_batches(
        local_results.repartition("key").sortWithinPartitions("key"),
        finder.sort_globally,
        schema,
    )
    spans = expr("sort_array(collect_set(shiftleft(bigint(start), 32) + end)) AS spans")

    result_name = unique_column_name(documents, "result")
    result_col = chunked_udf(partial(_remove_spans, whole_characters), _RESULT_SCHEMA)(
        "bytes", "spans"
    ).alias(result_name)
    deduplicated = _join_document_aggregates(corpus, repeats, spans).select(
        "others.*", col("bytes").cast("string").alias(text), result_col
    )
    return with_struct_fields(deduplicated, col(result_name)).drop(result_name)
