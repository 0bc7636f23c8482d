"""Byte-level BPE encoding and decoding of a corpus, producing the same ids as the ``tokenizers`` library.

Spark counts the words in the corpus, and the most frequent ones are compiled with their ids into a
transducer that executors memory-map. Encoding looks words up there and falls back to the merge rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from posixpath import basename

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from corpuslake.llm.merges import MergeTable
from corpuslake.llm.pretokenize import split_words
from corpuslake.llm.ragged import Ragged
from corpuslake.llm.tallies import most_frequent, count_values
from corpuslake.llm.texts import (
    chunked_udf,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from corpuslake.llm.transducer import Transducer
from corpuslake.runtime import new_scratch_path
from corpuslake.sources import filesystem

_MAX_LEXICON_WORD_LENGTH = 64
# Each distinct word is looked up once per chunk, so chunks are larger than for other operators.
_CHUNK_BYTES = 2 << 20


def _words(special_tokens: list[bytes], texts: pa.Array) -> pa.Array:
    return split_words(texts, special_tokens)[0]


def encode_texts(merges: MergeTable, lexicon: Transducer, texts: pa.Array) -> pa.Array:
    """Encode each text as an array of token ids."""
    words, offsets = split_words(texts, list(merges.special_tokens))
    words = words.dictionary_encode()
    distinct_words = Ragged.of_bytes(words.dictionary)
    ids, in_lexicon = lexicon.look_up(distinct_words)
    miss_indices = np.flatnonzero(~in_lexicon)
    ids = ids.replaced(
        miss_indices, merges.merge(distinct_words.take(miss_indices))
    ).take(words.indices.to_numpy())
    return Ragged(ids.values, ids.offsets[offsets]).to_lists()


@dataclass(frozen=True)
class BpeTokenizer:
    """A BPE tokenizer holding merge rules and the name of a lexicon file distributed to the session's executors."""

    merges: MergeTable
    lexicon_file: str

    @classmethod
    def compile(
        cls,
        documents: DataFrame,
        tokenizer_file: str,
        *,
        lexicon_words: int = 100_000,
        text: str = "text",
    ) -> BpeTokenizer:
        """Load a tokenizer from a ``.json`` file and build its lexicon from the most frequent words in the corpus.

        The lexicon is only a cache and never affects the output, so the tokenizer also works on any other corpus.
        """
        spark = documents.sparkSession
        merges = MergeTable.from_json(filesystem.read_bytes(spark, tokenizer_file))
        counts = count_values(
            documents.select(sanitize_text(text)),
            partial(_words, list(merges.special_tokens)),
            "binary",
        )
        words = most_frequent(
            counts.filter(f"n > 1 AND length(value) <= {_MAX_LEXICON_WORD_LENGTH}"),
            lexicon_words,
        )
        lexicon = dict(
            zip(
                words.to_pylist(),
                (tuple(ids.tolist()) for ids in merges.merge(Ragged.of_bytes(words))),
            )
        )
        lexicon |= {
            token: (token_id,) for token, token_id in merges.special_tokens.items()
        }

        path = new_scratch_path(spark, "lexicon") + ".bin"
        filesystem.write_bytes(spark, path, Transducer.compile(lexicon).to_bytes())
        spark.sparkContext.addFile(filesystem.qualify_path(spark, path))
        return cls(merges, basename(path))

    def _encode(self, texts: pa.Array) -> pa.Array:
        return encode_texts(
            self.merges,
            Transducer.memory_mapped(SparkFiles.get(self.lexicon_file)),
            texts,
        )

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        return to_struct_array(token_ids=ids, decoded=self.merges.decode(ids))

    def encode(
        self, documents: DataFrame, *, text: str = "text", output: str = "token_ids"
    ) -> DataFrame:
        """Add a column of token ids for each full text. Special tokens in the text are encoded, but none are added.

        A null or empty text produces no ids. Rows are encoded independently, so duplicate rows and empty
        tables are preserved. An existing ``output`` column is overwritten, and all others pass through.
        """
        return documents.withColumn(
            output,
            chunked_udf(self._encode, "array<int>", _CHUNK_BYTES)(sanitize_text(text)),
        )

    def decode(
        self, df: DataFrame, *, ids: str = "token_ids", output: str = "decoded"
    ) -> DataFrame:
        """Add a column with the decoded text of each array of ids, including special tokens.

        A null array decodes to an empty string, null and unknown ids are skipped, and an incomplete character
        decodes to U+FFFD. An existing ``output`` column is overwritten, and all others pass through.
        """
        return df.withColumn(output, chunked_udf(self.merges.decode, "string")(ids))

    def round_trip(self, documents: DataFrame, *, text: str = "text") -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode`, using one Python worker per task instead of two."""
        round_trip_udf = chunked_udf(
            self._round_trip, "token_ids array<int>, decoded string", _CHUNK_BYTES
        )
        return with_struct_fields(documents, round_trip_udf(sanitize_text(text)))
