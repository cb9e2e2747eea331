from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS
from wagecraft.llm.queries import TOKENIZER_FILE
from wagecraft.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def texts(small_dir: str) -> list[str | None]:
    """Return the test dataset's texts plus edge cases. Each text's index is its ``doc_id``."""
    return (
        pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )


@pytest.fixture(scope="session")
def corpus_dir(
    small_dir: str, texts: list, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Create a directory with ``texts`` as the documents table and a copy of the benchmark table."""
    data_dir = tmp_path_factory.mktemp("corpus")
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "source": [None if i % 7 == 0 else f"src{i % 3}" for i in range(len(texts))],
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/benchmark.parquet"), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def documents(frame: Callable[..., DataFrame]) -> Callable[[Sequence], DataFrame]:
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` rows."""
    return lambda rows: frame("doc_id long, text string", rows)


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.read(spark, TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text in a single ``tokenizers`` call."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
