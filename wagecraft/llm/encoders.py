"""A common interface to the tokenizer libraries, for use in Spark tasks.

Encoders do not add BOS or EOS tokens, truncate or pad.
"""

from __future__ import annotations

import os
import string
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from wagecraft.functions.arrays import find_run_starts
from wagecraft.llm.byte_table import to_bytes
from wagecraft.llm.columnar import RaggedArray
from wagecraft.llm.known_pieces import PieceCache

# For typical words, a full encoding cache takes about 40 MB per Python worker.
MAX_KNOWN_PIECES = 600_000
MAX_KNOWN_PIECE_BYTES = 48

_PIECES_PER_CALL = 4096
_PIECES_PER_STRING = 128

# Texts are split before any of these characters when it follows an ASCII letter or digit.
_PUNCTUATION = b",.;/"
_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)

# The first two UTF-8 bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_PREFIXES = (0xC285, 0xC2A0, 0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380)


class TokenBoundaries(NamedTuple):
    """Positions in an encoded text that no token can span, regardless of distant context."""

    offsets: np.ndarray
    tokens_before: np.ndarray
    n_tokens: int


class Encoder(Protocol):
    # Number of characters next to a split point that may tokenize differently due to the split.
    margin: int

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as unsigned 32-bit integers."""

    def boundaries(self, text: str) -> TokenBoundaries:
        """Encode one text and return its token boundaries as code point offsets."""


class TokenizersEncoder:
    """Encoder backed by the ``tokenizers`` library.

    Most words in a corpus are repeats, so their encodings are cached. Byte-level BPE encodes each
    match of its pre-tokenizer regex independently, so texts are split into pieces at guaranteed
    match boundaries and only cache misses are sent to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._added = tokenizer.get_added_tokens_decoder()
        self._known = PieceCache()
        self.margin = 8 + max(
            (len(token.content) for token in self._added.values()), default=0
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._may_cut:
            return self._ask_library(texts)
        text_bytes = RaggedArray.of_bytes(texts)
        is_boundary = self._is_cut(text_bytes)
        is_boundary[text_bytes.bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        pieces = (
            RaggedArray(text_bytes.values, piece_bounds).as_binary().dictionary_encode()
        )
        ids = RaggedArray.of_bytes(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        byte_bounds = ids.bounds[piece_bounds.searchsorted(text_bytes.bounds)]
        return RaggedArray(ids.values.view(np.uint32), byte_bounds // 4)

    def boundaries(self, text: str) -> TokenBoundaries:
        """Return the start of each pre-token, since the model never merges across pre-tokens."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        start_indices = find_run_starts(np.array(encoding.word_ids))
        offsets = encoding.offsets
        return TokenBoundaries(
            np.array([offsets[i][0] for i in start_indices]),
            start_indices,
            len(encoding),
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token id, via the inverse byte table. The last entry is for unknown ids."""
        if not isinstance(self._tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
            raise ValueError(
                "Only a byte-level vocabulary can be decoded to the original bytes"
            )
        vocabulary = self._tokenizer.get_vocab()
        table = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            table[token_id] = (
                token.encode() if token_id in self._added else to_bytes(token)
            )
        return pa.array(table, pa.large_binary())

    def _ask_library(self, texts: pa.Array) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return _to_ragged_array([encoding.ids for encoding in encodings])

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        cache_indices = self._known.find(pieces)
        cached_ids = self._known.packed_ids.take(cache_indices)
        miss_indices = np.flatnonzero(cache_indices == 0)
        if not len(miss_indices):
            return cached_ids
        uncached = pieces.take(miss_indices)
        batches = (
            uncached[i : i + _PIECES_PER_CALL]
            for i in range(0, len(miss_indices), _PIECES_PER_CALL)
        )
        encoded = pa.concat_arrays(
            [self._encode_joined(batch).as_binary() for batch in batches]
        )
        # Frequent pieces tend to appear early, so a full cache skips new pieces instead of evicting.
        cacheable = np.flatnonzero(
            RaggedArray.of_bytes(uncached).sizes <= MAX_KNOWN_PIECE_BYTES
        )
        to_cache = cacheable[: max(MAX_KNOWN_PIECES - len(self._known), 0)]
        self._known.add(uncached.take(to_cache), encoded.take(to_cache))
        result_indices = np.arange(len(pieces))
        result_indices[miss_indices] = len(pieces) + np.arange(len(miss_indices))
        return pa.concat_arrays([cached_ids, encoded]).take(result_indices)

    def _encode_joined(self, pieces: pa.Array) -> RaggedArray:
        """Return each piece's token ids, concatenating pieces as the library is slow on short strings.

        Two pieces are concatenated only if they meet at a split point, which no token can span.
        The tokens' byte lengths then determine where each piece's ids end.
        """
        piece_bytes = RaggedArray.of_bytes(pieces)
        is_string_boundary = ~self._is_cut(piece_bytes)[piece_bytes.bounds]
        is_string_boundary[::_PIECES_PER_STRING] = True
        strings = RaggedArray(
            piece_bytes.values, piece_bytes.bounds[is_string_boundary]
        ).as_binary()
        ids = self._ask_library(strings.view(pa.large_string())).values
        token_bounds = RaggedArray.of_bytes(self.token_bytes.take(ids)).bounds
        return RaggedArray(ids, token_bounds.searchsorted(piece_bytes.bounds))

    def _is_cut(self, text_bytes: RaggedArray) -> np.ndarray:
        """Return a byte mask of the split points from ``_cuts``, with an extra entry for the end."""
        mask = np.zeros(len(text_bytes.values) + 1, bool)
        mask[self._cuts(text_bytes.values)] = True
        # Trailing whitespace in one text must not count as preceding the next text's first word.
        mask[text_bytes.bounds - 1] = False
        return mask

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Find the offsets where a byte-level pre-tokenizer match starts, regardless of wider context.

        These are a space or line feed before a word, and punctuation after a letter or digit.
        """
        space_offsets = np.flatnonzero(
            (data[:-2] == ord(" ")) | (data[:-2] == ord("\n"))
        )
        is_punctuation = np.logical_or.reduce(
            [data[1:] == char for char in _PUNCTUATION]
        )
        before_punctuation = np.flatnonzero(is_punctuation)
        return np.append(
            space_offsets[
                self._opens_word[data[space_offsets + 1], data[space_offsets + 2]]
            ],
            before_punctuation[_IS_ALPHANUMERIC[data[before_punctuation]]] + 1,
        )

    @cached_property
    def _opens_word(self) -> np.ndarray:
        """Lookup table of the byte pairs that cannot start whitespace or an added token."""
        table = np.ones((256, 256), bool)
        table[: ord(" ") + 1] = False
        table.flat[list(_WIDE_SPACE_PREFIXES)] = False
        table[[token.content.encode()[0] for token in self._added.values()]] = False
        return table

    @cached_property
    def _may_cut(self) -> bool:
        """Whether this is plain byte-level BPE, whose tokens preserve every byte of the input."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            self._tokenizer.normalizer is None
            and isinstance(model, models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and None not in map(model.token_to_id, pre_tokenizers.ByteLevel.alphabet())
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or len(
                    self._cuts(np.frombuffer(token.content.encode() + b"xx", np.uint8))
                )
                for token in self._added.values()
            )
        )


class SentencePieceEncoder:
    """Encoder backed by a ``sentencepiece`` model."""

    margin = 32

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)

    def encode(self, texts: pa.Array) -> RaggedArray:
        return _to_ragged_array(
            self._processor.encode(texts.to_pylist(), num_threads=1)
        )

    def boundaries(self, text: str) -> TokenBoundaries:
        """Return the positions between two characters that are never adjacent in a vocabulary piece."""
        encoded = self._processor.encode(text, out_type="offset_mapping")
        piece_pairs = pairwise(self._spellings[token_id] for token_id in encoded["ids"])
        start_indices = [
            i
            for i, (left, right) in enumerate(piece_pairs, 1)
            if left[-1:] + right[:1] not in self._joined_characters
        ]
        offsets = [encoded["offsets"][i][0] for i in start_indices]
        return TokenBoundaries(
            np.array(offsets), np.array(start_indices), len(encoded["ids"])
        )

    @cached_property
    def _spellings(self) -> list[str]:
        """The piece for each token id, or an empty string for byte-fallback tokens."""
        model = self._processor
        return [
            "" if model.is_byte(token_id) else model.id_to_piece(token_id)
            for token_id in range(len(model))
        ]

    @cached_property
    def _joined_characters(self) -> set[str]:
        return {
            left + right for piece in self._spellings for left, right in pairwise(piece)
        }


def _to_ragged_array(ids: list[list[int]]) -> RaggedArray:
    bounds = np.cumsum([0, *map(len, ids)])
    return RaggedArray(
        np.fromiter(chain.from_iterable(ids), np.uint32, bounds[-1]), bounds
    )
