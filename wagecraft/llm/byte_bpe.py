"""Lossless encoding and decoding between text and byte-level BPE token ids.

Tokens are byte sequences, so one character can span several tokens. Offsets are therefore expanded
to character boundaries, and decoding concatenates all bytes before interpreting them as UTF-8.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from wagecraft.functions.numbers import quote_identifier
from wagecraft.llm.columnar import RaggedArray, with_kernel_columns, sanitize_text
from wagecraft.llm.vocabulary import ENCODED_SLICE_BYTES, Vocabulary


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer backed by a rank file or a ``tokenizers`` definition.

    Rows are processed independently, so document ids may be null or duplicated.
    """

    vocabulary: Vocabulary

    def __post_init__(self) -> None:
        if self.vocabulary.suffix == ".model":
            raise ValueError("A SentencePiece model is no byte-level vocabulary")

    def encode(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``token_ids`` and the code point offsets ``token_starts`` and ``token_ends``.

        If a character is split across tokens, each token's span includes it. Null or empty text
        produces empty arrays.
        """
        schema = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
        return with_kernel_columns(
            documents,
            sanitize_text(text_col),
            self._encode,
            schema,
            ENCODED_SLICE_BYTES,
        )

    def decode(self, df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Decode arrays of token ids, adding the exact ``decoded_bytes`` and ``decoded_text``.

        An array may start or end mid-character. The text then contains U+FFFD at that position, but
        the bytes of consecutive arrays still concatenate losslessly. A null array is treated as
        empty; a null or unknown id decodes to U+FFFD.
        """
        ids = coalesce(col(quote_identifier(ids_col)).cast("array<long>"), array())
        decoded_df = with_kernel_columns(df, ids, self._decode, "decoded_bytes binary")
        text = make_valid_utf8(col("decoded_bytes").cast("string"))
        return decoded_df.withColumn("decoded_text", text)

    def round_trip(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode text for training and decode it in the same pass, so losslessness can be verified.

        Adds ``packed_ids`` (little-endian unsigned 32-bit integers), ``n_tokens``,
        ``n_split_tokens`` (the number of tokens that start mid-character) and ``decoded_bytes``.
        """
        schema = "packed_ids binary, n_tokens long, n_split_tokens long, decoded_bytes binary"
        text = sanitize_text(text_col)
        return with_kernel_columns(
            documents, text, self._round_trip, schema, ENCODED_SLICE_BYTES
        )

    def _encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        ids = self.vocabulary.encoder().encode(texts)
        starts, ends = _character_spans(self._token_bytes(ids.values))
        doc_offsets = starts[np.repeat(ids.bounds[:-1], ids.sizes)]
        return {
            "token_ids": ids.as_lists(),
            "token_starts": RaggedArray(starts - doc_offsets, ids.bounds).as_lists(),
            "token_ends": RaggedArray(ends - doc_offsets, ids.bounds).as_lists(),
        }

    def _decode(self, id_lists: pa.Array) -> dict[str, pa.Array]:
        unknown_id = len(self.vocabulary.encoder().token_bytes) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._token_bytes(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        row_offsets = np.append(0, np.cumsum(id_lists.value_lengths().to_numpy()))
        return {
            "decoded_bytes": RaggedArray(
                tokens.values, tokens.bounds[row_offsets]
            ).as_binary()
        }

    def _round_trip(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        ids = self.vocabulary.encoder().encode(texts)
        tokens = self._token_bytes(ids.values)
        starts, ends = _character_spans(tokens)
        return {
            "packed_ids": ids.as_binary(),
            "n_tokens": ids.sizes,
            "n_split_tokens": ids.count(starts[1:] < ends[:-1]),
            "decoded_bytes": RaggedArray(
                tokens.values, tokens.bounds[ids.bounds]
            ).as_binary(),
        }

    def _token_bytes(self, ids: np.ndarray) -> RaggedArray:
        return RaggedArray.of_bytes(self.vocabulary.encoder().token_bytes.take(ids))


def _character_spans(tokens: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and exclusive end offsets, expanded to whole characters."""
    cumulative_chars = np.cumsum((tokens.values & 0xC0) != 0x80, dtype=np.int32)
    return (
        cumulative_chars[tokens.bounds[:-1]] - 1,
        cumulative_chars[tokens.bounds[1:] - 1],
    )
