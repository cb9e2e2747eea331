"""A corpus stored as a single compressed stream of token ids with random access.

The stream contains the documents in ascending id order, each followed by an end-of-document token.
It is split into shards at document boundaries, and each shard is compressed as a separate Re-Pair
``Grammar``. A store is a directory containing:

* ``shards``: Parquet with one row per shard. ``part`` is the partition id of the task that wrote
  it, and ``offset`` is the number of tokens before it in that partition. Each row also holds the
  document ids, the document lengths and the grammar's four arrays as binary values.
* ``parts``: Parquet with each partition's start position in the stream (``part_start``). It is
  written last, so its presence marks the store as complete.

Spark commits the files, so task retries never produce duplicate shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagecraft.functions.numbers import quote_identifier
from wagecraft.llm.columnar import RaggedArray, slice_bounds, sanitize_text
from wagecraft.llm.grammar import Grammar
from wagecraft.llm.vocabulary import ENCODED_SLICE_BYTES, Vocabulary
from wagecraft.runtime import (
    LARGE_ROW_PARQUET_OPTIONS,
    create_local_dataframe,
    ship_package,
)

_SHARD_SCHEMA = """
    offset long, n_tokens long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, doc_lengths array<long>,
    terminals binary, rules binary, rule_lengths binary, sequence binary
"""


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``. Reads return token ids as little-endian uint32 ``packed_ids``."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        end_id: int = 0,
        shard_tokens: int = 750_000,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> TokenStore:
        """Tokenize and write ``documents``. Fails if the store already exists.

        A shard is flushed once it reaches ``shard_tokens`` tokens. Null or empty text is encoded as
        just ``end_id``. No rows are dropped: null ids sort first, and rows with duplicate ids are
        ordered by a hash of their text.
        """
        docs_df = documents.select(
            col(quote_identifier(id_col)).cast("long").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        sorted_df = docs_df.withColumn("tie", xxhash64("text")).orderBy("doc_id", "tie")
        compress = partial(
            _build_shards,
            vocabulary=vocabulary,
            end_id=end_id,
            shard_tokens=shard_tokens,
        )
        shards_df = _map_batches(sorted_df, compress, _SHARD_SCHEMA).withColumn(
            "part", spark_partition_id()
        )
        shards_df.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
            f"{self.path}/shards"
        )

        # Collects only one row per partition, regardless of the number of shards and documents.
        part_sizes = sorted(
            self._stored_shards().groupBy("part").sum("n_tokens").collect()
        )
        part_starts = np.cumsum([0, *(size for _, size in part_sizes)]).tolist()
        part_rows = [
            (part, start)
            for (part, _), start in zip(part_sizes, part_starts[:-1], strict=True)
        ]
        parts_df = create_local_dataframe(
            self.spark, part_rows, "part int, part_start long"
        )
        parts_df.coalesce(1).write.parquet(f"{self.path}/parts")
        return self

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its ``start`` position in the stream."""
        parts_df = broadcast(self.spark.read.parquet(f"{self.path}/parts"))
        joined_df = self._stored_shards().join(parts_df, "part")
        return joined_df.withColumn("start", col("part_start") + col("offset"))

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, packed_ids)`` per document, end token included."""
        schema = "doc_id long, start long, n_tokens long, packed_ids binary"
        return _map_batches(self.shards(), _read_all_documents, schema)

    def document(self, doc_id: int) -> DataFrame:
        """Look up ``doc_id`` in ``documents``, reading and expanding only that document's symbols."""
        in_id_range = lit(doc_id).between(col("first_doc_id"), col("last_doc_id"))
        schema = "doc_id long, start long, n_tokens long, packed_ids binary"
        read_document = partial(_read_document, doc_id=doc_id)
        return _map_batches(self.shards().where(in_id_range), read_document, schema)

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return the token range ``[start, stop)`` as one ``(start, packed_ids)`` row per shard."""
        begin = greatest("start", lit(start))
        end = least(col("start") + col("n_tokens"), lit(stop))
        overlapping_df = (
            self.shards().where(begin < end).withColumns({"begin": begin, "end": end})
        )
        return _map_batches(overlapping_df, _stretches, "start long, packed_ids binary")

    def _stored_shards(self) -> DataFrame:
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
            f"{self.path}/shards"
        )


def _map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields each output batch as a dict of columns."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, spark_schema)


def _build_shards(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int,
) -> Iterator[dict[str, list]]:
    offset = 0
    doc_ids = []
    doc_lengths = []
    token_chunks = []
    for batch in batches:
        for start, stop in slice_bounds(
            batch["text"], min(ENCODED_SLICE_BYTES, 3 * shard_tokens)
        ):
            encoded = vocabulary.encoder().encode(batch["text"][start:stop])
            token_chunks.append(np.insert(encoded.values, encoded.bounds[1:], end_id))
            doc_ids += batch["doc_id"][start:stop].to_pylist()
            doc_lengths += (encoded.sizes + 1).tolist()
            if sum(doc_lengths) >= shard_tokens:
                yield _build_shard_row(offset, doc_ids, doc_lengths, token_chunks)
                offset = offset + sum(doc_lengths)
                doc_ids = []
                doc_lengths = []
                token_chunks = []
    if doc_ids:
        yield _build_shard_row(offset, doc_ids, doc_lengths, token_chunks)


def _build_shard_row(
    offset: int,
    doc_ids: list[int | None],
    doc_lengths: list[int],
    token_chunks: list[np.ndarray],
) -> dict[str, list]:
    row = {
        "offset": offset,
        "n_tokens": sum(doc_lengths),
        "first_doc_id": next(
            (doc_id for doc_id in doc_ids if doc_id is not None), None
        ),
        "last_doc_id": doc_ids[-1],
        "doc_ids": doc_ids,
        "doc_lengths": doc_lengths,
        **Grammar.compress(np.concatenate(token_chunks)).to_fields(),
    }
    return {name: [value] for name, value in row.items()}


def _opened(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, Any], Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar.from_fields(shard)


def _read_all_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for shard, grammar in _opened(batches):
        token_ids = RaggedArray(
            grammar.expand(0, shard["n_tokens"]), np.cumsum([0, *shard["doc_lengths"]])
        )
        yield {
            "doc_id": shard["doc_ids"],
            "start": shard["start"] + token_ids.bounds[:-1],
            "n_tokens": token_ids.sizes,
            "packed_ids": token_ids.as_binary(),
        }


def _read_document(
    batches: Iterable[pa.RecordBatch], doc_id: int
) -> Iterator[dict[str, list]]:
    for shard, grammar in _opened(batches):
        offset = 0
        for stored_id, length in zip(
            shard["doc_ids"], shard["doc_lengths"], strict=True
        ):
            if stored_id == doc_id:
                yield {
                    "doc_id": [doc_id],
                    "start": [shard["start"] + offset],
                    "n_tokens": [length],
                    "packed_ids": [grammar.expand(offset, offset + length).tobytes()],
                }
            offset += length


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    for shard, grammar in _opened(batches):
        token_ids = grammar.expand(
            shard["begin"] - shard["start"], shard["end"] - shard["start"]
        )
        yield {"start": [shard["begin"]], "packed_ids": [token_ids.tobytes()]}
