r"""Vectorized pre-tokenization: split texts into the words within which byte-level BPE applies merges.

The words are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from corpuslake.llm.ragged import Ragged, concat_ranges
from corpuslake.llm.texts import CharacterClasses

_LETTER, _NUMBER, _OTHER, _WHITE = range(4)
# Contraction suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_splitter = ByteLevel(add_prefix_space=False)


def _classify_character(character: str) -> int:
    """Classify a character using the tokenizer itself, since its Unicode version may differ from Python's."""
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(_splitter.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _WHITE


_character_classes = CharacterClasses(_classify_character)


def _find_special_token_spans(
    texts: Ragged, special_tokens: Sequence[bytes]
) -> np.ndarray:
    content, spans = texts.values.tobytes(), []
    if any(token in content for token in special_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in zip(texts.offsets, texts.offsets[1:]):
            spans += [match.span() for match in pattern.finditer(content, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def split_words(
    column: pa.Array, special_tokens: Sequence[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as a binary array, and each text's offsets into it. Each special token is a single word."""
    texts = Ragged.of_bytes(column)
    data = texts.values
    char_classes = _character_classes(texts.values)
    special_spans = _find_special_token_spans(texts, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[special_spans] = True
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace character before a word from its run, and attach it to the word if it is a plain space.
    is_whitespace = char_classes == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_word_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    is_word_start[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    word_offsets = np.flatnonzero(is_word_start)
    return Ragged(data, word_offsets).to_binary(), np.searchsorted(
        word_offsets, texts.offsets
    )
