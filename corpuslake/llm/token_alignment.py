"""Alignment of two tokenizations of the same bytes, for cross-tokenizer model distillation.

Token boundaries shared by tokenizers A and B split a text into *groups*. A *link* is an A token and a B token
whose byte spans overlap, so it never crosses a group boundary. Texts are aligned within their partition, and only
counts per ID pair are shuffled. Input rows need ``a_ids`` and ``b_ids``, as produced by :meth:`TokenizerPair.encode`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from corpuslake.functions.arrays import to_numpy
from corpuslake.llm.ragged import Ragged, concat_ranges, run_offsets
from corpuslake.llm.tallies import most_frequent
from corpuslake.llm.texts import (
    chunked_udf,
    chunks,
    to_struct_array,
    with_struct_fields,
)
from corpuslake.llm.workers import Batches, map_batches, coalesce_batches
from corpuslake.runtime import materialize_as_table

_TOKEN_ID_BITS = 20
_CHUNK_TOKENS = 1 << 17
# Small enough for each hash table to fit in the CPU cache.
_ENDS_PER_DICTIONARY = 1 << 13
_GROUPS_AT_ONCE = 1 << 17
_COUNT_BATCH_SIZE = 1 << 21
_ALIGNMENT_SCHEMA = "a_cuts array<int>, b_cuts array<int>, a_links array<int>, b_links array<int>, groups string"
_SUPPORT_SCHEMA = (
    "n_best bigint, count_sum bigint, rare array<struct<pair: bigint, n: bigint>>"
)
# Delimiters that follow an ID in serialized groups: within a side, end of side A, end of group, end of text.
_DELIMITERS = (",", "|", ";", "")


def _find_shared_boundaries(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Return the number of A and B tokens before each shared boundary, in order, starting with offset 0."""
    boundaries = [np.zeros((2, 1), np.int32)]
    for b_start in range(0, len(b_ends), _ENDS_PER_DICTIONARY):
        ends = b_ends[b_start : b_start + _ENDS_PER_DICTIONARY]
        a_start = np.searchsorted(a_ends, ends[0])
        a_stop = np.searchsorted(a_ends, ends[-1], "right")
        # pd.Index is a hash table from B's end offsets to tokens. Probing it with A's offsets intersects the two sets.
        b_indices = pd.Index(ends).get_indexer(a_ends[a_start:a_stop])
        a_indices = np.flatnonzero(b_indices >= 0)
        boundaries.append(
            np.array(
                [a_start + a_indices + 1, b_start + b_indices[a_indices] + 1], np.int32
            )
        )
    return np.hstack(boundaries)


@lru_cache(maxsize=1)
def _build_id_strings(size: int) -> pa.Array:
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(size) for sep in _DELIMITERS],
        pa.large_binary(),
    )


@dataclass(frozen=True)
class Alignment:
    """Aligned tokens of concatenated texts. Group ``g`` starts at token positions ``a_cuts[g]`` and ``b_cuts[g]``."""

    a: Ragged
    b: Ragged
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray

    def _slices(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(self.a_cuts), _GROUPS_AT_ONCE):
            chunk = slice(start, start + _GROUPS_AT_ONCE + 1)
            yield self.a_cuts[chunk], self.b_cuts[chunk]

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of linked A and B tokens, in order, for a bounded number of groups at a time.

        The first tokens of a group are linked, as are the last. Every other A boundary falls inside a B token,
        which links to the A tokens on both sides. A group of m and n tokens thus has m + n - 1 links, not m * n.
        """
        for a_cuts, b_cuts in self._slices():
            positions = np.arange(a_cuts[0], a_cuts[-1], dtype=np.int32)
            bounds = a_cuts - a_cuts[0]
            first, last = np.full((2, len(positions)), -1, np.int32)
            first[bounds[:-1]], last[bounds[1:] - 1] = b_cuts[:-1], b_cuts[1:] - 1
            interior = np.flatnonzero(last < 0)
            last[interior] = first[interior + 1] = np.searchsorted(
                self.b_ends, self.a_ends[positions[interior]]
            )
            yield np.repeat(positions, last - first + 1), concat_ranges(
                first, last - first + 1
            ).astype(np.int32)

    def id_pairs(self) -> tuple[Ragged, np.ndarray]:
        """Return the distinct linked ID pairs per text, each packed into one integer, and their link counts."""
        partial_counts = []
        for a_links, b_links in self.links():
            text_indices = Ragged(
                a_links, np.searchsorted(a_links, self.a.offsets)
            ).owners
            keys = (
                text_indices << _TOKEN_ID_BITS | self.a.values[a_links]
            ) << _TOKEN_ID_BITS | self.b.values[b_links]
            partial_counts.append(np.unique(keys, return_counts=True))
        keys, counts = map(np.concatenate, zip(*partial_counts))
        if len(partial_counts) > 1:
            order = np.argsort(keys, kind="stable")
            run_starts = run_offsets(keys[order])[:-1]
            keys = keys[order[run_starts]]
            counts = np.add.reduceat(counts[order], run_starts)
        offsets = np.searchsorted(
            keys, np.arange(len(self.a) + 1) << 2 * _TOKEN_ID_BITS
        )
        return Ragged(keys & (1 << 2 * _TOKEN_ID_BITS) - 1, offsets), counts

    def written(self, vocab_size: int) -> pa.Array:
        """Serialize each text's groups in the format ``a1,a2|b1;a3|b2,b3``."""
        text_boundaries = self.a.offsets + self.b.offsets
        content = bytearray()
        offsets = np.zeros_like(text_boundaries)
        for a_cuts, b_cuts in self._slices():
            sizes = np.column_stack([np.diff(a_cuts), np.diff(b_cuts)]).ravel()
            a_mask = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
            ids = np.empty(len(a_mask), np.int32)
            ids[a_mask], ids[~a_mask] = (
                self.a.values[a_cuts[0] : a_cuts[-1]],
                self.b.values[b_cuts[0] : b_cuts[-1]],
            )
            ids *= len(_DELIMITERS)
            ids[np.cumsum(sizes) - 1] += np.tile(
                np.int32([_DELIMITERS.index("|"), _DELIMITERS.index(";")]),
                len(a_cuts) - 1,
            )
            ends = text_boundaries - a_cuts[0] - b_cuts[0]
            in_chunk = (ends > 0) & (ends <= len(ids))
            ids[ends[in_chunk] - 1] += _DELIMITERS.index("") - _DELIMITERS.index(";")
            id_strings = Ragged.of_bytes(_build_id_strings(vocab_size).take(ids))
            offsets[in_chunk] = len(content) + id_strings.offsets[ends[in_chunk]]
            content += id_strings.values.data
        return (
            Ragged(np.frombuffer(content, np.uint8), offsets)
            .to_binary()
            .view(pa.string())
        )


def _to_relative_positions(
    positions: np.ndarray, tokens: Ragged, side: str
) -> pa.Array:
    """Convert sorted batch-level token positions to one array per text, relative to that text's first token."""
    text_offsets = tokens.offsets.astype(np.int32)
    by_text = Ragged(positions, np.searchsorted(positions, text_offsets, side))
    shifts = np.repeat(text_offsets[:-1], by_text.lengths)
    return Ragged(
        np.subtract(positions, shifts, out=shifts), by_text.offsets
    ).to_lists()


def _pair() -> Column:
    return expr(f"shiftleft(bigint(a_id), {_TOKEN_ID_BITS}) | b_id AS pair")


@dataclass(frozen=True)
class TokenAligner:
    """Aligns the output of any two tokenizers with up to a million IDs each, given the byte length of every token.

    Rows with null or empty IDs have no groups or links. An error is raised if the two sides of a row differ in
    total byte length, or if a token has zero length. Duplicate rows count as separate documents.
    """

    a_lengths: np.ndarray
    b_lengths: np.ndarray

    def __post_init__(self) -> None:
        if max(len(self.a_lengths), len(self.b_lengths)) > 1 << _TOKEN_ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << _TOKEN_ID_BITS} ids")

    def alignment(self, a_ids: pa.Array, b_ids: pa.Array) -> Alignment:
        """Compute the alignment groups for a batch of texts."""
        a = Ragged.of_lists(a_ids)
        b = Ragged.of_lists(b_ids)
        a_bytes = Ragged(self.a_lengths[a.values], a.offsets)
        b_bytes = Ragged(self.b_lengths[b.values], b.offsets)
        if not (
            a_bytes.values.all()
            and b_bytes.values.all()
            and np.array_equal(a_bytes.sums(), b_bytes.sums())
        ):
            raise ValueError(
                "both sides of a row must stand for the same bytes, and every token for at least one"
            )
        a_ends = np.cumsum(a_bytes.values, dtype=np.int32)
        b_ends = np.cumsum(b_bytes.values, dtype=np.int32)
        return Alignment(a, b, a_ends, b_ends, *_find_shared_boundaries(a_ends, b_ends))

    def _align(self, a_ids: pa.Array, b_ids: pa.Array) -> pa.Array:
        aligned = self.alignment(a_ids, b_ids)
        a_links, b_links = (
            _to_relative_positions(np.concatenate(positions), tokens, "left")
            for positions, tokens in zip(zip(*aligned.links()), (aligned.a, aligned.b))
        )
        return to_struct_array(
            a_cuts=_to_relative_positions(aligned.a_cuts[1:], aligned.a, "right"),
            b_cuts=_to_relative_positions(aligned.b_cuts[1:], aligned.b, "right"),
            a_links=a_links,
            b_links=b_links,
            groups=aligned.written(max(len(self.a_lengths), len(self.b_lengths))),
        )

    def align(self, tokens: DataFrame) -> DataFrame:
        """Add alignment groups and links to each row of ``tokens``, without a shuffle.

        Group ``g`` ends after ``a_cuts[g]`` tokens of ``a_ids`` and ``b_cuts[g]`` tokens of ``b_ids``. ``groups``
        holds all groups serialized as ``a1,a2|b1;a3|b2,b3``. Link ``k`` connects the tokens at zero-based positions
        ``a_links[k]`` and ``b_links[k]``. These five columns replace any of the same name; others pass through.
        """
        return with_struct_fields(
            tokens,
            chunked_udf(self._align, _ALIGNMENT_SCHEMA, _CHUNK_TOKENS)(
                "a_ids", "b_ids"
            ),
        )

    def _count_pairs(self, batches: Batches) -> Batches:
        id_chunks = (
            batch[chunk]
            for batch in batches
            for chunk in chunks(*batch.columns, limit=_CHUNK_TOKENS)
        )
        pairs = (
            pa.record_batch(
                {"pair": self.alignment(*chunk.columns).id_pairs()[0].values}
            )
            for chunk in id_chunks
        )
        for pair_batch in coalesce_batches(pairs, _COUNT_BATCH_SIZE):
            yield pa.record_batch(
                list(np.unique(pair_batch[0], return_counts=True)), ["pair", "n"]
            )

    def link_counts(self, tokens: DataFrame) -> DataFrame:
        """Return each linked ``a_id`` and ``b_id`` pair with its document frequency, ``n_documents``.

        ``best`` flags the most frequent pair for each ``a_id``, including ties.
        """
        counts = map_batches(
            tokens.select("a_ids", "b_ids"), self._count_pairs, "pair bigint, n bigint"
        )
        counts = counts.groupBy("pair").agg(F.sum("n").alias("n_documents"))
        id_exprs = (
            f"int(shiftright(pair, {_TOKEN_ID_BITS})) AS a_id",
            f"int(pair % {1 << _TOKEN_ID_BITS}) AS b_id",
        )
        max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
        return counts.selectExpr(*id_exprs, "n_documents").withColumn(
            "best", F.col("n_documents") == max_count
        )

    def _support(
        self, lookup: list[np.ndarray], a_ids: pa.Array, b_ids: pa.Array
    ) -> pa.Array:
        (lookup_pairs, n_documents, is_best), (pairs, n) = (
            lookup,
            self.alignment(a_ids, b_ids).id_pairs(),
        )
        indices = np.searchsorted(lookup_pairs, pairs.values)
        found = lookup_pairs[indices] == pairs.values
        n_best, count_sum = (
            Ragged(n * found * col[indices], pairs.offsets).sums()
            for col in (is_best, n_documents)
        )
        rare = pairs.keep(~found)
        rare_lists = pa.ListArray.from_arrays(
            pa.array(rare.offsets, pa.int32()),
            to_struct_array(pair=rare.values, n=n[~found]),
        )
        return to_struct_array(n_best=n_best, count_sum=count_sum, rare=rare_lists)

    def link_support(
        self,
        tokens: DataFrame,
        counts: DataFrame,
        key: str,
        *,
        broadcast_pairs: int = 2_000_000,
    ) -> DataFrame:
        """Score each row's links against precomputed :meth:`link_counts`. ``key`` must uniquely identify a row.

        ``n_best`` is the number of links whose pair is flagged ``best``, and ``count_sum`` is the sum of the pair
        counts over all links. Up to ``broadcast_pairs`` of the most frequent pairs are broadcast. Only the rarer
        pairs are joined, so the join has no hot keys. Pairs missing from ``counts`` contribute zero.
        """
        counts = counts.select(_pair(), "n_documents", "best")
        frequent_pairs = most_frequent(
            counts.selectExpr("struct(*) AS value", "n_documents AS n"), broadcast_pairs
        )
        sentinel = pa.array([(1 << 2 * _TOKEN_ID_BITS, 0, False)], frequent_pairs.type)
        columns = pa.concat_arrays([frequent_pairs.sort(by="pair"), sentinel]).flatten()
        lookup = tokens.sparkSession.sparkContext.broadcast(
            list(map(to_numpy, columns))
        )

        support_udf = chunked_udf(
            lambda *ids: self._support(lookup.value, *ids),
            _SUPPORT_SCHEMA,
            _CHUNK_TOKENS,
        )
        support_df = tokens.select(
            F.col(key).alias("key"), support_udf("a_ids", "b_ids").alias("of")
        )
        support_df = materialize_as_table(support_df.select("key", "of.*"))
        rare_df = support_df.select("key", inline("rare")).join(
            counts.hint("merge"), "pair"
        )
        partial_sums_df = support_df.drop("rare").union(
            rare_df.selectExpr("key", "if(best, n, 0)", "n * n_documents")
        )
        totals_df = partial_sums_df.groupBy("key").agg(
            F.sum("n_best"), F.sum("count_sum")
        )
        return totals_df.toDF(key, "n_best", "count_sum")
