"""Toxicity scoring with positive-unlabeled (PU) learning from confirmed toxic texts and an unlabeled corpus.

Unlabeled texts are never assumed to be non-toxic. The features, called *cues*, are words and word prefixes that are
much more frequent in toxic texts than in the corpus. A text is scored by its passage with the highest total cue weight.
Weights are fitted on all texts with :mod:`corpuslake.llm.positive_unlabeled`, and scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from corpuslake.functions.arrays import SparseRows, to_numpy
from corpuslake.llm.hashing import (
    LOW_BYTE_MASKS,
    HashFilter,
    uint64_windows,
    hash_to_buckets,
)
from corpuslake.llm.positive_unlabeled import (
    fit_positive_unlabeled,
    sigmoid,
    summed_losses,
)
from corpuslake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from corpuslake.llm.tallies import count_values
from corpuslake.llm.texts import (
    Words,
    map_text_chunks,
    chunked_udf,
    to_struct_array,
    sanitize_text,
)
from corpuslake.llm.workers import Batches, map_batches
from corpuslake.ml.vectorizers import check_model_size
from corpuslake.operators.joins import lookup_join
from corpuslake.runtime import materialize_as_table
from corpuslake.sources.store import Store

PASSAGE_WORDS = 200

_PREFIX_LENGTHS = (4, 5, 6, 7)
# Compare passages in fixed point so that the selected passage never depends on other texts in the batch.
_FIXED_POINT_UNIT = 2.0**-24
# Texts with more cues than this are included in every distributed pass but excluded from the driver-side sample.
_MAX_LOCAL_CUES = 500
# Regularization strength, in units of one toxic text's loss. Each weight's penalty is divided by its cue's G statistic.
_PENALTY = 2
_PREFILTER_BITS = 18
# Cue selection thresholds: minimum count in toxic texts, chi-squared critical value at 1%, and minimum odds ratio.
_MIN_SIGHTINGS = 3
_SIGNIFICANT = 6.63
_MIN_ODDS_RATIO = 4
_CUE_MATCHES_SCHEMA = "cues array<int>, reach array<int>"


def _extract_terms(texts: pa.Array) -> Ragged:
    """Return a row of 64-bit terms per word: its hash and its prefixes, with 0 where the word is too short."""
    words = Words.of(texts)
    blocks = uint64_windows(words.data)[words.starts]
    lengths = words.ends - words.starts
    prefixes = [
        (blocks & LOW_BYTE_MASKS[size]) * (lengths >= size) for size in _PREFIX_LENGTHS
    ]
    return Ragged(
        np.column_stack([words.hashes().values, *prefixes]).view(np.int64),
        words.offsets,
    )


def _deduplicate_terms(terms: Ragged) -> Ragged:
    is_first = np.zeros(len(terms.values), bool)
    is_first[np.unique(terms.values[:, 0] + terms.owners, return_index=True)[1]] = True
    return terms.keep(is_first)


def _terms_of_distinct_words(texts: pa.Array) -> pa.Array:
    """Return each word once per text, and each prefix once per distinct word that starts with it."""
    terms = _deduplicate_terms(
        map_text_chunks(
            lambda chunks: _deduplicate_terms(_extract_terms(chunks)), texts
        )
    ).values
    return pa.array(terms[terms != 0])


def _mask_unselected_terms(wanted: HashFilter, texts: pa.Array) -> pa.Array:
    """Return the terms of distinct words, masking filtered-out terms to 0 so they still count toward the total."""
    terms = to_numpy(_terms_of_distinct_words(texts))
    return pa.array(terms * wanted.may_hold(terms))


def _lookup_cue_indices(cues: np.ndarray, texts: pa.Array) -> Ragged:
    """Map each term from :func:`_extract_terms` to its index in the sorted ``cues``, or -1 if it is not a cue."""
    terms = _extract_terms(texts)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[hash_to_buckets(cues.view(np.uint64), _PREFILTER_BITS)] = True
    is_candidate = prefilter[
        hash_to_buckets(terms.values.view(np.uint64), _PREFILTER_BITS)
    ]
    cue_indices = np.full(terms.values.shape, -1, "i4")
    positions = np.searchsorted(cues[:-1], terms.values[is_candidate])
    cue_indices[is_candidate] = np.where(
        cues[positions] == terms.values[is_candidate], positions, -1
    )
    return Ragged(cue_indices, terms.offsets)


@dataclass(frozen=True)
class _CueMatches:
    """Each text's matched ``cues``, in order. ``reach[i]`` counts matches in the passage from match ``i``, inclusive."""

    cues: Ragged
    reach: np.ndarray

    @classmethod
    def in_texts(cls, cues: np.ndarray, texts: pa.Array) -> _CueMatches:
        cue_indices = map_text_chunks(partial(_lookup_cue_indices, cues), texts)
        word_indices, term_indices = np.nonzero(cue_indices.values >= 0)
        matches = Ragged(
            cue_indices.values[word_indices, term_indices],
            np.searchsorted(word_indices, cue_indices.offsets),
        )
        positions = word_indices + PASSAGE_WORDS * matches.owners
        return cls(
            matches,
            np.searchsorted(positions, positions + PASSAGE_WORDS)
            - np.arange(len(positions)),
        )

    def to_struct(self) -> pa.Array:
        return to_struct_array(
            cues=self.cues.to_lists(),
            reach=Ragged(self.reach.astype("i4"), self.cues.offsets).to_lists(),
        )

    def worst_passages(self, weights: np.ndarray) -> SparseRows:
        """Return the cues in each text's top-scoring passage, breaking ties by most cues, then earliest position."""
        prefix_sums = lengths_to_offsets(
            (weights / _FIXED_POINT_UNIT + 1).astype(np.int64)[self.cues.values]
        )
        scores = prefix_sums[np.arange(len(self.reach)) + self.reach] - prefix_sums[:-1]
        nonempty_rows = np.flatnonzero(self.cues.lengths)
        max_scores = np.repeat(
            np.maximum.reduceat(scores, self.cues.offsets[nonempty_rows]),
            self.cues.lengths[nonempty_rows],
        )
        starts = np.flatnonzero(scores == max_scores)
        starts = starts[np.searchsorted(starts, self.cues.offsets[nonempty_rows])]
        columns = self.cues.values[concat_ranges(starts, self.reach[starts])]
        return SparseRows(
            len(self.cues),
            np.repeat(nonempty_rows, self.reach[starts]),
            columns,
            np.ones(len(columns)),
        )


def _compute_batch_losses(
    examples: pa.RecordBatch, parameters: np.ndarray
) -> np.ndarray:
    matches = _CueMatches(
        Ragged.of_lists(examples["cues"]), to_numpy(examples["reach"].flatten())
    )
    is_toxic, counts = (to_numpy(examples[name]) for name in ("toxic", "count"))
    return summed_losses(
        matches.worst_passages(parameters[:-1]), is_toxic, counts, parameters
    )


def _compute_distributed_losses(
    examples: DataFrame, parameters: np.ndarray
) -> np.ndarray:
    """Sum the losses in one pass over the materialized examples. Each task emits only its nonzero partial sums."""

    def sum_partition_losses(batches: Batches) -> Batches:
        sums = np.ravel(
            sum((_compute_batch_losses(batch, parameters) for batch in batches), 0.0)
        )
        yield pa.record_batch({"place": np.flatnonzero(sums), "sum": sums[sums != 0]})

    totals = (
        map_batches(examples, sum_partition_losses, "place bigint, sum double")
        .groupBy("place")
        .sum("sum")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), 3 * (len(parameters) + 2)
    ).reshape(-1, 3)


def _build_examples(
    toxic: DataFrame, unlabeled: DataFrame, cues: np.ndarray
) -> DataFrame:
    """Materialize the cue matches of both tables, grouping texts with identical matches into a row with a ``count``."""
    match_cues_udf = chunked_udf(
        lambda texts: _CueMatches.in_texts(cues, texts).to_struct(), _CUE_MATCHES_SCHEMA
    )
    texts = toxic.withColumn("toxic", lit(True)).union(
        unlabeled.withColumn("toxic", lit(False))
    )
    matches = texts.select("toxic", match_cues_udf("text").alias("found")).select(
        "toxic", "found.*"
    )
    return materialize_as_table(matches.groupBy(matches.columns).count())


def _collect_weighted_sample(
    examples: DataFrame, max_examples: int, seed: int
) -> pa.RecordBatch:
    """Collect about ``max_examples`` examples, sampled in proportion to count and reweighted to represent all rows."""
    n_rows, n_texts = examples.selectExpr("count(*)", "sum(count)").first()
    sampling_interval = -(-n_texts // max_examples) if n_rows > max_examples else 1
    is_sampled = pmod(
        xxhash64(lit(seed), "cues", "reach"), lit(sampling_interval)
    ) < col("count")
    sample = examples.filter(is_sampled & (F.size("cues") <= _MAX_LOCAL_CUES))
    table = sample.withColumn(
        "count", greatest("count", lit(sampling_interval))
    ).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _deduplicate_texts(df: DataFrame, text: str) -> DataFrame:
    """Deduplicate texts, comparing the full text only for rows that share a hash."""
    texts = df.select(sanitize_text(text).alias("text")).withColumn(
        "hash", xxhash64("text")
    )
    duplicate_hashes = materialize_as_table(
        texts.groupBy("hash").count().filter("count > 1").select("hash")
    )
    unique_texts, duplicate_candidates = (
        lookup_join(texts, duplicate_hashes, "hash", how).select("text")
        for how in ("anti", "semi")
    )
    return unique_texts.union(duplicate_candidates.distinct())


def _select_cues(
    toxic: DataFrame, unlabeled: DataFrame, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all terms significantly overrepresented in the toxic texts, sorted, and their G statistics."""
    toxic_counts = materialize_as_table(
        count_values(toxic, _terms_of_distinct_words, "bigint")
    )
    candidates = toxic_counts.filter(col("n") >= _MIN_SIGHTINGS)
    candidate_filter = HashFilter.of(candidates.select("value"))
    corpus_counts = materialize_as_table(
        count_values(
            unlabeled, partial(_mask_unselected_terms, candidate_filter), "bigint"
        )
    )
    scale = try_divide(
        *(counts.agg(F.sum("n")).scalar() for counts in (toxic_counts, corpus_counts))
    )
    terms = candidates.join(corpus_counts.toDF("value", "usual"), "value", "left")
    terms = terms.withColumn("expected", (coalesce("usual", lit(0)) + 0.5) * scale)
    terms = terms.withColumn(
        "surprise", expr("2 * (n * ln(n / expected) - n + expected)")
    )
    min_lift = _MIN_ODDS_RATIO / (1 - prior + _MIN_ODDS_RATIO * prior)
    cues = terms.filter(
        (col("surprise") >= _SIGNIFICANT) & (col("n") >= min_lift * col("expected"))
    )
    cues = materialize_as_table(cues.select("value", "surprise"))
    n_cues = cues.count()
    check_model_size(cues.sparkSession, 8 * n_cues, f"fitting {n_cues} cues")
    cues = cues.toArrow().sort_by("value")
    return cues["value"].to_numpy(), cues["surprise"].to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity model whose log-odds are ``intercept`` plus the maximum sum of cue ``weights`` in a 200-word window."""

    cues: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        toxic: DataFrame,
        unlabeled: DataFrame,
        prior: float,
        *,
        max_examples: int = 10_000,
        seed: int = 0,
        text: str = "text",
    ) -> ToxicityModel:
        """Select cues and fit their weights on all distinct texts, without truncation.

        All cues are kept, and an error is raised if they do not fit in memory. The cue matches of about
        ``max_examples`` texts per table are collected to the driver to guide the optimizer between distributed passes.

        ``prior`` is the estimated fraction of unlabeled texts that are toxic. If there is nothing to learn,
        such as with an empty table or a prior of 0 or 1, the model predicts the prior for every text.
        """
        if not 0 <= prior <= 1:
            raise ValueError(f"the prior is a share, not {prior}")
        toxic = _deduplicate_texts(toxic, text)
        unlabeled = _deduplicate_texts(unlabeled, text)
        cues, g_statistics = _select_cues(toxic, unlabeled, prior)
        if not len(cues) or prior in (0, 1):
            with np.errstate(divide="ignore"):
                return cls(
                    cues[:0], np.zeros(0), float(np.log(prior) - np.log(1 - prior))
                )

        examples = _build_examples(toxic, unlabeled, cues)
        n_rows, n_toxic = examples.selectExpr(
            "count(*)", "sum(count) FILTER (WHERE toxic)"
        ).first()
        subsets = (examples.filter("toxic"), examples.filter("NOT toxic"))
        local_sample = pa.concat_batches(
            [_collect_weighted_sample(subset, max_examples, seed) for subset in subsets]
        )
        distributed_loss_fn = (
            partial(_compute_distributed_losses, examples)
            if len(local_sample) < n_rows
            else None
        )
        penalties = _PENALTY * prior / n_toxic / g_statistics
        return cls(
            cues,
            *fit_positive_unlabeled(
                partial(_compute_batch_losses, local_sample),
                prior,
                penalties,
                distributed_loss_fn,
            ),
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        passages = _CueMatches.in_texts(self.cues, texts).worst_passages(self.weights)
        return pa.array(
            sigmoid(passages.times(self.weights[:, None])[:, 0] + self.intercept)
        )

    def score(self, documents: DataFrame, *, text: str = "text") -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 for the full text of each document, without a shuffle.

        Surrounding clean text never dilutes a toxic passage, and very long texts are processed in chunks. Null or
        empty texts have no cues and get the lowest score. Rows are scored independently, so duplicates are preserved
        and empty input gives empty output. An existing ``score`` column is replaced; other columns pass through.
        """
        return documents.withColumn(
            "score", chunked_udf(self.predict, "double")(sanitize_text(text))
        )

    def save(self, store: Store, name: str) -> None:
        """Save the model for reuse on other corpora."""
        store.write_arrays(name, vars(self))

    @classmethod
    def load(cls, store: Store, name: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        return cls(
            **{field: values[()] for field, values in store.read_arrays(name).items()}
        )
