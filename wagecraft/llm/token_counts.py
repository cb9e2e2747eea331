"""Exact token counts for documents of any length, in bounded memory.

Encoding a text takes about 100 times its size in memory, and counting fixed-size chunks introduces
errors at every split. Large texts are therefore encoded in overlapping chunks with offsets, and
adjacent chunks are spliced at a shared boundary away from their truncated edges.

The splice is exact. The left chunk is tokenized correctly except for its last few characters, so
the boundary also exists in the full text and no token spans it. Tokenization after a boundary does
not depend on the preceding text, so the right chunk is also correct from that point. If the chunks
share no boundary, the overlap is widened.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wagecraft.llm.columnar import with_kernel_columns, sanitize_text
from wagecraft.llm.encoders import Encoder
from wagecraft.llm.vocabulary import ENCODED_SLICE_BYTES, Vocabulary

_WIDENING_FACTOR = 4


class TokenCount(NamedTuple):
    n_tokens: int
    n_chunks: int
    n_widenings: int


class _Chunk:
    """The token count of ``text[start:end]`` and the boundaries unaffected by truncation."""

    def __init__(self, encoder: Encoder, text: str, start: int, end: int) -> None:
        self.start, self.end = start, min(end, len(text))
        offsets, tokens_before, self.n_tokens = encoder.boundaries(text[start:end])
        is_stable = (offsets >= encoder.margin) & (
            start + offsets <= self.end - encoder.margin
        )
        self.offsets = start + offsets[is_stable]
        self.tokens_before = tokens_before[is_stable]


def count_tokens_chunked(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> TokenCount:
    """Count the tokens in ``text`` using overlapping chunks with a stride of ``chunk_chars``."""
    left = _Chunk(encoder, text, 0, chunk_chars)
    # ``token_offset`` converts a token index in the left chunk to its index in the full text.
    token_offset = 0
    n_chunks = 1
    n_widenings = 0
    overlap = overlap_chars
    while left.end < len(text):
        right = _Chunk(encoder, text, left.end - overlap, left.end + chunk_chars)
        _, left_indices, right_indices = np.intersect1d(
            left.offsets, right.offsets, return_indices=True
        )
        if len(left_indices):
            token_offset += int(
                left.tokens_before[left_indices[-1]]
                - right.tokens_before[right_indices[-1]]
            )
            left = right
            overlap = overlap_chars
            n_chunks = n_chunks + 1
        else:
            overlap = _WIDENING_FACTOR * overlap
            n_widenings = n_widenings + 1
            left = _Chunk(encoder, text, left.start, right.start + overlap)
    return TokenCount(token_offset + left.n_tokens, n_chunks, n_widenings)


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens, matching the result of the vocabulary's tokenizer library on the full text.

    Rows are counted independently, so ids may be null or duplicated. A null or empty text has zero
    bytes and zero tokens. Special token strings in a text follow that library's behavior.
    """

    vocabulary: Vocabulary
    chunk_chars: int = 65_536
    overlap_chars: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap_chars < self.chunk_chars:
            raise ValueError("The overlap must be positive and shorter than a chunk")

    def count(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``n_bytes``, ``n_tokens`` and the chunking stats ``n_chunks`` and ``n_widenings``."""
        schema = "n_bytes long, n_tokens long, n_chunks long, n_widenings long"
        return with_kernel_columns(
            documents, sanitize_text(text_col), self._count, schema, ENCODED_SLICE_BYTES
        )

    def _count(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        encoder = self.vocabulary.encoder()
        counts = np.tile(
            TokenCount(n_tokens=0, n_chunks=1, n_widenings=0), (len(texts), 1)
        )
        # Texts that fit in one chunk need no splicing, so encode them as a batch.
        is_single_chunk = pc.utf8_length(texts).to_numpy() <= self.chunk_chars
        counts[is_single_chunk, 0] = encoder.encode(texts.filter(is_single_chunk)).sizes
        for row in np.flatnonzero(~is_single_chunk):
            text = texts[row].as_py()
            counts[row] = count_tokens_chunked(
                encoder, text, self.chunk_chars, self.overlap_chars
            )
        return dict(
            zip(TokenCount._fields, counts.T, strict=True),
            n_bytes=pc.binary_length(texts),
        )
