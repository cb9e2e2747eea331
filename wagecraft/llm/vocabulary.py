"""Load tokenizer files once and broadcast them to the executors."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import PurePosixPath

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wagecraft.llm.byte_table import tokenizer_from_ranks
from wagecraft.llm.encoders import Encoder, SentencePieceEncoder, TokenizersEncoder
from wagecraft.sources import files

MAX_VOCABULARY_BYTES = 64 * 2**20

# Encoding more text per call lowers the ratio of distinct words to total words.
ENCODED_SLICE_BYTES = 2 * 2**20

_LOADERS = {
    ".json": lambda content: TokenizersEncoder(Tokenizer.from_buffer(content)),
    ".tiktoken": lambda content: TokenizersEncoder(tokenizer_from_ranks(content)),
    ".model": SentencePieceEncoder,
}


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition (.json), a rank file (.tiktoken) or a SentencePiece .model."""

    suffix: str
    sha256: str
    content: Broadcast = field(compare=False, repr=False)

    @classmethod
    def read(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> Vocabulary:
        """Load the file ``name`` from a Spark-readable ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = f"{folder or os.environ['TOKENIZER_DIR']}/{name}"
        suffix = PurePosixPath(name).suffix
        if suffix not in _LOADERS:
            raise ValueError(f"{path} is none of the known kinds {sorted(_LOADERS)}")
        if files.get_total_bytes(spark, path) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
        content = files.read(spark, path)
        digest = hashlib.sha256(content).hexdigest()
        return cls(suffix, digest, spark.sparkContext.broadcast(content))

    def encoder(self) -> Encoder:
        """Return the tokenizer, which is cached per Python worker and reused across tasks."""
        return _load_encoder(self)


@lru_cache(maxsize=1)
def _load_encoder(vocabulary: Vocabulary) -> Encoder:
    return _LOADERS[vocabulary.suffix](vocabulary.content.value)
