"""Language identification using averaged embeddings of hashed subwords and a linear softmax (Joulin et al., 2017).

Spark materializes a bounded sample of labeled texts and resamples subwords from each full text every epoch.
A small model is trained on them with stochastic gradient descent, then documents are scored without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from corpuslake.functions.arrays import to_lists, to_matrix, to_numpy
from corpuslake.llm.hashing import (
    LOW_BYTE_MASKS,
    uint64_windows,
    mix64,
    hash_to_buckets,
)
from corpuslake.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
)
from corpuslake.llm.samples import sample_texts
from corpuslake.llm.texts import (
    LETTER,
    MARK,
    categories,
    chunked_udf,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from corpuslake.runtime import materialize_as_table
from corpuslake.sources.store import Store

UNDETERMINED = "und"

_SUBWORD_BYTES = (2, 3, 4, 5)
_BUCKET_BITS = 18
_DIMENSIONS = 16

_PIECE_BYTES = 1 << 17

_LEARNING_RATE = 0.5
# An epoch makes about one pass over the texts per subsample size, but runs at least _MIN_STEPS steps.
_MIN_STEPS, _BATCH = 600, 16
# Subwords sampled per text each epoch, and the per-step subsample sizes. Subsampling lets a model trained on long
# texts generalize to short ones.
_DRAWN_SUBWORDS, _GLIMPSES = 256, (8, 24, 64)
# Halve the learning rate when validation loss improves by less than _MIN_GAIN; stop after _STALLS such plateaus.
_MIN_GAIN, _STALLS = 0.005, 3
_CALIBRATION_INTERVAL = 5
_SNIPPET_BYTES = (4, 8, 16, 32, 64)
# Calibration search grid: logit scales, and the subword counts at which half of the scale applies.
_SCALES = np.geomspace(0.25, 4, 17)
_HALF_TRUSTS = (8, 16, 32, 64, 128, 256)

_EXAMPLE_SCHEMA = "usable boolean, size bigint, subwords array<int>, snippet array<int>"


def _normalize_texts(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text as lowercase words delimited and padded by single spaces, and whether it contains a letter."""
    padded = Ragged.of_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
        )
    )
    byte_categories = categories(padded.values)
    in_word = (byte_categories == LETTER) | (byte_categories == MARK)
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[padded.offsets[:-1]] = True
    lengths = np.fromiter(
        map(np.count_nonzero, Ragged(keep_mask, padded.offsets)), np.int64
    )
    normalized = Ragged(
        np.where(in_word, padded.values, np.uint8(ord(" ")))[keep_mask],
        lengths_to_offsets(lengths),
    )
    return normalized, np.logical_or.reduceat(
        byte_categories == LETTER, padded.offsets[:-1]
    )


def _hash_subwords(windows: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Hash the first ``lengths`` bytes of each 8-byte window to a 1-based bucket ID."""
    return hash_to_buckets(windows & LOW_BYTE_MASKS[lengths], _BUCKET_BITS) + 1


def _iter_subword_buckets(texts: Ragged, start: int, end: int) -> Iterator[np.ndarray]:
    """Yield bucket IDs at positions ``[start, end)`` per subword length; subwords crossing a text boundary get 0."""
    windows = uint64_windows(texts.values[start : end + 8])[: end - start].copy()
    for length in _SUBWORD_BYTES:
        buckets = _hash_subwords(windows, length)
        invalid_starts = np.maximum(
            texts.offsets[1:] - np.arange(1, length)[:, None], texts.offsets[:-1]
        )
        buckets[
            invalid_starts[(start <= invalid_starts) & (invalid_starts < end)] - start
        ] = 0
        yield buckets


def _subword_counts(texts: Ragged) -> np.ndarray:
    return sum(np.maximum(texts.lengths - length + 1, 0) for length in _SUBWORD_BYTES)


def _build_examples(column: pa.Array, seeds: pa.Array) -> pa.Array:
    """Return each text's subword count, a random sample of its subwords, and the subwords of a mid-text snippet."""
    texts, has_letter = _normalize_texts(column)
    windows = uint64_windows(texts.values)
    starts = texts.offsets[:-1, None]
    sizes = texts.lengths[:, None]
    lengths = np.minimum(np.resize(_SUBWORD_BYTES, _DRAWN_SUBWORDS), sizes)
    random_ints = (
        mix64(
            to_numpy(seeds).view(np.uint64)[:, None]
            + np.arange(_DRAWN_SUBWORDS, dtype=np.uint64)
        )
        >> 1
    )
    sampled_buckets = _hash_subwords(
        windows[starts + random_ints.view(np.int64) % (sizes - lengths + 1)], lengths
    )

    offsets = np.arange(_DRAWN_SUBWORDS) // len(_SUBWORD_BYTES)
    positions = np.maximum(sizes // 2 - 1, 0) + offsets
    in_snippet = (offsets < np.take(_SNIPPET_BYTES, sizes % len(_SNIPPET_BYTES))) & (
        positions + lengths <= sizes
    )
    snippet_buckets = _hash_subwords(
        windows[(starts + positions)[in_snippet]], lengths[in_snippet]
    ).astype(np.int32)
    snippets = Ragged(
        snippet_buckets, lengths_to_offsets(in_snippet.sum(axis=1))
    ).to_lists()
    subwords = to_lists(sampled_buckets.astype(np.int32))
    return to_struct_array(
        usable=has_letter,
        size=_subword_counts(texts),
        subwords=subwords,
        snippet=snippets,
    )


def _sample_epoch_examples(sample: DataFrame, epoch: int) -> pa.Table:
    """Collect one epoch's examples from texts that contain a letter, sorted deterministically by ``label``."""
    examples = with_struct_fields(
        sample,
        chunked_udf(_build_examples, _EXAMPLE_SCHEMA)(
            "text", xxhash64("draw", lit(epoch))
        ),
    )
    return (
        examples.filter("usable")
        .drop("text")
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _GradientDescentTrainer:
    """SGD trainer for embeddings and softmax weights. Embeddings start at zero, so unseen subwords add nothing."""

    def __init__(self, classes: int, seed: int) -> None:
        self._random = np.random.default_rng(seed)
        self.embeddings = np.zeros(((1 << _BUCKET_BITS) + 1, _DIMENSIONS), np.float32)
        self.weights = self._random.normal(size=(_DIMENSIONS, classes)).astype(
            np.float32
        )

    def _epoch(self, examples: np.ndarray, labels: np.ndarray, rate: float) -> None:
        inv_freq = 1 / np.bincount(labels)[labels]
        steps = max(len(_GLIMPSES) * len(labels) // _BATCH, _MIN_STEPS)
        for step, batch in enumerate(
            self._random.choice(
                len(labels), (steps, _BATCH), p=inv_freq / inv_freq.sum()
            )
        ):
            size = _GLIMPSES[step % len(_GLIMPSES)]
            buckets = examples[
                batch[:, None],
                self._random.integers(_DRAWN_SUBWORDS, size=(_BATCH, size)),
            ]
            hidden = self.embeddings[buckets].mean(axis=1)
            errors = _softmax(hidden @ self.weights)
            errors[np.arange(_BATCH), labels[batch]] -= 1
            flat_idx = buckets[:, :, None] * _DIMENSIONS + np.arange(_DIMENSIONS)
            grads = errors @ self.weights.T
            np.subtract.at(
                self.embeddings.ravel(),
                flat_idx.ravel(),
                np.tile(rate / size * grads, size).ravel(),
            )
            self.weights -= rate / _BATCH * hidden.T @ errors

    def _loss(self, examples: np.ndarray, labels: np.ndarray) -> float:
        hidden = np.concatenate(
            [self.embeddings[examples[:, :size]].mean(axis=1) for size in _GLIMPSES]
        )
        true_class_probs = _softmax(hidden @ self.weights)[
            np.arange(len(hidden)), np.tile(labels, len(_GLIMPSES))
        ]
        return -np.log(true_class_probs + 1e-9).mean()

    def settle(
        self,
        sampler: Callable[[int], np.ndarray],
        labels: np.ndarray,
        held_back: np.ndarray,
        max_epochs: int,
    ) -> None:
        """Train with early stopping on the ``held_back`` validation texts, or on all texts if there are none.

        ``sampler`` returns every text's sampled subwords for a given epoch.
        """
        val_mask = held_back if held_back.any() else ~held_back
        val_examples = sampler(0)[val_mask]
        best_loss = np.inf
        n_plateaus = 0
        for epoch in range(1, max_epochs + 1):
            self._epoch(
                sampler(epoch)[~held_back],
                labels[~held_back],
                _LEARNING_RATE / 2**n_plateaus,
            )
            loss = self._loss(val_examples, labels[val_mask])
            best_loss, n_plateaus = min(best_loss, loss), n_plateaus + int(
                loss > best_loss - _MIN_GAIN
            )
            if n_plateaus == _STALLS:
                return
        raise RuntimeError(f"the language model has not settled in {max_epochs} epochs")


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    The logits for a text with ``n`` subwords are multiplied by ``scale * n / (n + half_trust)``. A prediction is
    rejected if its score is below ``min_score`` or the fraction of subwords seen in training is below ``min_familiar``.
    """

    languages: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    half_trust: float = _HALF_TRUSTS[0]
    min_score: float = 0.5
    min_familiar: float = 0.0

    @classmethod
    def fit(
        cls,
        labeled_docs: DataFrame,
        *,
        max_examples: int = 4000,
        max_epochs: int = 1000,
        precision: float = 0.9,
        seed: int = 0,
        text: str = "text",
        label: str = "lang",
    ) -> LanguageModel:
        """Train on at most ``max_examples`` distinct, untruncated texts, balanced across labels.

        Every fifth text is held out for early stopping, score calibration and choosing the lowest score threshold
        that achieves ``precision``. Raises ``RuntimeError`` if validation loss has not converged after ``max_epochs``.
        Rows with no label or no letters are ignored; if none remain, the model has no languages and rejects all texts.
        """
        examples = labeled_docs.select(
            col(label).cast("string").alias("label"), sanitize_text(text).alias("text")
        )
        sampled_docs = materialize_as_table(sample_texts(examples, max_examples, seed))
        if not len(sample := _sample_epoch_examples(sampled_docs, 0)):
            return cls(
                np.array([UNDETERMINED]),
                np.zeros((1, (1 << _BUCKET_BITS) + 1), np.float32),
                np.zeros((1, 1)),
            )
        languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
        val_mask = (
            np.arange(len(labels)) - np.searchsorted(labels, labels) + 1
        ) % _CALIBRATION_INTERVAL == 0

        def sample_subwords(epoch: int) -> np.ndarray:
            return to_matrix(
                (_sample_epoch_examples(sampled_docs, epoch) if epoch else sample)[
                    "subwords"
                ].combine_chunks()
            )

        trainer = _GradientDescentTrainer(len(languages), seed)
        trainer.settle(sample_subwords, labels, val_mask, max_epochs)
        # Project embeddings onto the subspace the softmax uses: one row per basis vector, at most one per language.
        basis, weights = np.linalg.qr(trainer.weights)
        model = cls(languages, basis.T @ trainer.embeddings.T, weights)
        return (
            model._calibrated(sample.filter(val_mask), labels[val_mask], precision)
            if val_mask.any()
            else model
        )

    def _probabilities(
        self, mean_embeddings: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        logits = np.einsum(
            "td,dl->tl", mean_embeddings.astype(float), self.weights.astype(float)
        )
        return _softmax(
            logits * (self.scale * n_subwords / (n_subwords + self.half_trust))[:, None]
        )

    def _calibrated(
        self, examples: pa.Table, labels: np.ndarray, precision: float
    ) -> LanguageModel:
        """Return a model calibrated on each validation text and its snippet, as full texts are rarely ambiguous."""
        full_texts, snippets = (
            Ragged.of_lists(examples[name].combine_chunks())
            for name in ("subwords", "snippet")
        )
        means = np.array(
            [
                self.embeddings[:, buckets].mean(axis=1)
                for buckets in (*full_texts, *snippets)
            ]
        )
        labels, n_subwords = np.tile(labels, 2), np.append(
            examples["size"], snippets.lengths
        )

        def log_loss(model: LanguageModel) -> float:
            return -np.log(
                model._probabilities(means, n_subwords)[np.arange(len(labels)), labels]
                + 1e-4
            ).mean()

        model = min(
            (
                replace(self, scale=a, half_trust=b)
                for a, b in product(_SCALES, _HALF_TRUSTS)
            ),
            key=log_loss,
        )
        probabilities = model._probabilities(means, n_subwords)
        by_score = np.argsort(-probabilities.max(axis=1))
        n_correct = np.cumsum((probabilities.argmax(axis=1) == labels)[by_score])
        cutoffs = by_score[n_correct >= precision * np.arange(1, len(labels) + 1)]
        threshold = (
            probabilities[cutoffs[-1]].max()
            if len(cutoffs) and cutoffs[-1] != by_score[-1]
            else 0.0
        )
        coverage = [np.mean(self.embeddings[0, buckets] != 0) for buckets in full_texts]
        return replace(
            model,
            min_score=max(self.min_score, threshold),
            min_familiar=np.quantile(coverage, 0.05) / 2,
        )

    def _sums(self, texts: Ragged) -> np.ndarray:
        """Sum the subword embeddings of each text. An extra last row counts the subwords seen in training."""
        n_chunks = -(-texts.lengths // _PIECE_BYTES)
        starts = np.repeat(texts.offsets[:-1], n_chunks) + _PIECE_BYTES * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        bounds = np.append(starts, len(texts.values))
        sums = np.zeros((len(self.embeddings) + 1, len(starts)))
        for batch in slices_by_size(np.diff(bounds), _PIECE_BYTES):
            offsets = starts[batch] - bounds[batch.start]
            for buckets in _iter_subword_buckets(
                texts, bounds[batch.start], bounds[batch.stop]
            ):
                values = [component.take(buckets) for component in self.embeddings]
                sums[:-1, batch] += [
                    np.add.reduceat(component, offsets) for component in values
                ]
                sums[-1, batch] += np.add.reduceat(
                    values[0] != 0, offsets, dtype=np.int32
                )
        return np.add.reduceat(sums, lengths_to_offsets(n_chunks)[:-1], axis=1)

    def predict(self, column: pa.Array) -> pa.Array:
        """Return ``lang_pred``, ``score`` and ``rejected`` for each text. Long texts are aggregated in chunks."""
        texts, has_letter = _normalize_texts(column)
        sums, (n_seen,) = np.split(self._sums(texts), [-1])
        n_subwords = np.maximum(_subword_counts(texts), 1)
        probabilities = self._probabilities((sums / n_subwords).T, n_subwords)
        language = np.where(
            has_letter, self.languages[probabilities.argmax(axis=1)], UNDETERMINED
        )
        score = np.where(language != UNDETERMINED, probabilities.max(axis=1), 0.0)
        rejected = (score < self.min_score) | (n_seen / n_subwords < self.min_familiar)
        return to_struct_array(
            lang_pred=pa.array(language.tolist(), pa.string()),
            score=score,
            rejected=rejected,
        )

    def identify(self, documents: DataFrame, *, text: str = "text") -> DataFrame:
        """Add the predicted language of each full text, its probability and a rejection flag to ``documents``.

        Texts that are null or have no letters are labeled ``und``, scored 0 and rejected. Ties are broken
        alphabetically. Rows are scored independently, so duplicates are preserved and empty input gives empty output.
        Existing ``lang_pred``, ``score`` and ``rejected`` columns are overwritten; other columns pass through.
        """
        predict_udf = chunked_udf(
            self.predict, "lang_pred string, score double, rejected boolean", 1 << 17
        )
        return with_struct_fields(documents, predict_udf(sanitize_text(text)))

    def save(self, store: Store, name: str) -> None:
        """Save the model for reuse on other corpora."""
        store.write_arrays(name, vars(self))

    @classmethod
    def load(cls, store: Store, name: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        return cls(
            **{field: values[()] for field, values in store.read_arrays(name).items()}
        )
