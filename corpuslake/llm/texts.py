"""Helpers for applying functions to Spark text columns and splitting text into words."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from corpuslake.functions.arrays import to_numpy
from corpuslake.llm.hashing import hash_spans
from corpuslake.llm.ragged import Ragged, lengths_to_offsets, slices_by_size
from corpuslake.llm.workers import prepare_workers, release_memory

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 64
_UNCLASSIFIED = 255
_WHITE_SPACE = re.compile(rb"\s")


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field to ``df`` as a top-level column, replacing any column of the same name."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _value_lengths(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.zeros(len(column), np.int64)
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    return to_numpy(lengths.fill_null(0)).astype(np.int64)


def chunks(*columns: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices that each hold about ``limit`` bytes or elements of the given text or array columns."""
    return slices_by_size(
        sum(map(_value_lengths, columns)) + _ROW_OVERHEAD_BYTES, limit
    )


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF over text or array columns whose working memory scales with ``limit``, not batch size."""
    prepare_workers()

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunks(*columns, limit=limit):
                yield func(*(column[chunk] for column in columns))
        release_memory()

    # Catalyst inlines deterministic UDFs into the filters that use them, which would evaluate them twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def map_text_chunks(
    func: Callable[[pa.Array], Ragged],
    texts: pa.Array,
    pattern: re.Pattern = _WHITE_SPACE,
) -> Ragged:
    """Apply ``func`` to each text, splitting long texts before ``pattern`` matches and concatenating the results."""
    content, boundaries = Ragged.of_bytes(texts), []
    for text_index in np.flatnonzero(content.lengths > 2 * CHUNK_BYTES):
        position, end = content.offsets[text_index : text_index + 2]
        while match := pattern.search(content.values, position + CHUNK_BYTES, end):
            boundaries.append(position := match.start())
    if not boundaries:
        return func(texts)
    segments = (
        Ragged(content.values, np.sort(np.append(content.offsets, boundaries)))
        .to_binary()
        .view(pa.string())
    )
    results = [func(segments[chunk]) for chunk in chunks(segments)]
    first_segment_indices = np.arange(len(content.offsets)) + np.searchsorted(
        boundaries, content.offsets
    )
    offsets = lengths_to_offsets(np.concatenate([result.lengths for result in results]))
    return Ragged(
        np.concatenate([result.values for result in results]),
        offsets[first_segment_indices],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


class CharacterClasses:
    """Labels each byte of valid UTF-8 with its character class, calling ``classify`` once per distinct character."""

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._classify = classify
        self._known = np.full(sys.maxunicode + 1, _UNCLASSIFIED, np.uint8)
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ).ljust(256, b"\0")

    def __call__(self, data: np.ndarray) -> np.ndarray:
        if len(data) <= 2 * CHUNK_BYTES:
            return self._of_characters(data)
        boundaries = np.arange(CHUNK_BYTES, len(data), CHUNK_BYTES)
        for _ in range(3):
            boundaries -= data[boundaries] & 0xC0 == 0x80
        return np.concatenate(
            [self._of_characters(chunk) for chunk in np.split(data, boundaries)]
        )

    def _of_characters(self, data: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(data >= 0xC0)
        sizes = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
        code_points = data[starts] & (0x7F >> sizes)
        longer_than = [np.flatnonzero(sizes > i) for i in range(4)]
        for i in (1, 2, 3):
            code_points[longer_than[i]] = (
                code_points[longer_than[i]] << 6
                | data[starts[longer_than[i]] + i] & 0x3F
            )
        for code_point in set(
            code_points[self._known[code_points] == _UNCLASSIFIED].tolist()
        ):
            self._known[code_point] = self._classify(chr(code_point))
        classes = translate(data, self._ascii)
        for i, char_indices in enumerate(longer_than):
            classes[starts[char_indices] + i] = self._known[code_points[char_indices]]
        return classes


SEPARATOR, LETTER, MARK, NUMBER, UNSPACED = range(5)

# Unicode character name prefixes for scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)


def _category(character: str) -> int:
    return {"L": LETTER, "M": MARK, "N": NUMBER}.get(
        unicodedata.category(character)[0], SEPARATOR
    )


def _category_or_unspaced(character: str) -> int:
    category = _category(character)
    return (
        UNSPACED
        if category and unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        else category
    )


categories = CharacterClasses(_category)
_word_categories = CharacterClasses(_category_or_unspaced)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``j`` contains words ``offsets[j]:offsets[j + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_runs(
        cls,
        texts: Ragged,
        word_mask: np.ndarray,
        standalone_mask: np.ndarray | None = None,
    ) -> Words:
        """Split each text into maximal runs of the bytes selected by ``word_mask``.

        Characters flagged in ``standalone_mask`` become single-character words.
        """
        is_boundary = np.zeros(len(word_mask) + 1, bool)
        is_boundary[texts.offsets] = True
        is_boundary[1:-1] |= word_mask[1:] != word_mask[:-1]
        if standalone_mask is not None and standalone_mask.any():
            is_boundary[1:-1] |= (standalone_mask[1:] | standalone_mask[:-1]) & (
                texts.values[1:] & 0xC0 != 0x80
            )
        starts = np.flatnonzero(is_boundary[:-1] & word_mask)
        ends = np.flatnonzero(is_boundary[1:] & word_mask) + 1
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase runs of letters, combining marks and digits.

        In scripts written without spaces, each character is a separate word.
        """
        lowercased = Ragged.of_bytes(pc.utf8_lower(texts))
        classes = _word_categories(lowercased.values)
        return cls.of_runs(lowercased, classes != SEPARATOR, classes == UNSPACED)

    def hashes(self) -> Ragged:
        """Return the word hashes of each text."""
        return Ragged(hash_spans(self.data, self.starts, self.ends), self.offsets)


def word_hashes(texts: pa.Array) -> Ragged:
    """Split each text into :class:`Words` and return their hashes."""
    return map_text_chunks(lambda segments: Words.of(segments).hashes(), texts)
