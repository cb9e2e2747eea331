"""The byte-to-Unicode mapping that byte-level BPE uses to make every byte printable."""

from __future__ import annotations

import base64
from itertools import count

from tokenizers import Tokenizer, models, pre_tokenizers

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_UNICODE = dict(
    zip((byte for byte in range(256) if byte not in _PRINTABLE), count(256))
)
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def to_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def tokenizer_from_ranks(rank_file: bytes) -> Tokenizer:
    """Build a byte-level BPE tokenizer from a file with a base64 token and its rank on each line.

    Rank files do not list merges, so any two tokens that concatenate to a third are merged, lowest
    rank first. They do not specify a split pattern either, so the byte-level BPE default is used.
    """
    entries = (line.split() for line in rank_file.splitlines() if line)
    ranks = {
        to_characters(base64.b64decode(token)): int(rank) for token, rank in entries
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer
