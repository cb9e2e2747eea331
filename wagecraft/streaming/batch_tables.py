"""Parquet tables for streaming output, partitioned by micro-batch ID.

Spark replays an interrupted batch. Writes are idempotent: the replay overwrites that batch's
partition and depends only on earlier ones, so every row is counted exactly once. Readers skip
uncommitted partitions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from wagecraft.operators.joins import join_lookup, materialize_lookup
from wagecraft.runtime import create_local_dataframe
from wagecraft.sources import files

_BATCH_COLUMN = "batch_no"


@dataclass(frozen=True)
class BatchTable:
    """A table containing the union of all committed batches. ``schema`` is a DDL string."""

    spark: SparkSession
    folder: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(self._path(batch_id), mode="overwrite")

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the rows from committed batches with an ID less than ``before``."""
        return self._scan(self._finished(before)).drop(_BATCH_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._scan([batch_id]).drop(_BATCH_COLUMN)

    def _path(self, batch_id: int | str) -> str:
        return f"{self.folder}/{_BATCH_COLUMN}={batch_id}"

    def _finished(self, before: float) -> list[int]:
        success_markers = files.glob_paths(self.spark, f"{self._path('*')}/_SUCCESS")
        batch_ids = (
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in success_markers
        )
        return [batch_id for batch_id in batch_ids if batch_id < before]

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, {_BATCH_COLUMN} bigint"
        if not batch_ids:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, batch_ids))


@dataclass(frozen=True)
class UpsertTable(BatchTable):
    """A merge-on-read table that returns the latest row for each key.

    Each batch writes only inserted or updated rows. A full snapshot is written every
    ``full_every`` batches, so readers never have to merge more than that many batches.
    """

    keys: Sequence[str]
    full_every: int = 16

    def write(self, df: DataFrame, batch_id: int) -> None:
        if batch_id % self.full_every == 0:
            df = df.unionByName(
                self.read(batch_id).join(df, list(self.keys), "left_anti")
            )
        super().write(df, batch_id)

    def read(self, before: float = math.inf) -> DataFrame:
        return self._latest(self._versions(before))

    def read_keys(self, keys_df: DataFrame, before: float) -> DataFrame:
        """Return the latest rows matching ``keys_df``, the distinct values of some or all keys."""
        versions_df = self._versions(before)
        if self._finished(before):
            lookup_df, size = materialize_lookup(keys_df)
            versions_df = join_lookup(
                versions_df, lookup_df, size, keys_df.columns, "left_semi"
            )
        return self._latest(versions_df)

    def _versions(self, before: float) -> DataFrame:
        committed_ids = self._finished(before)
        snapshot_id = max(
            (batch_id for batch_id in committed_ids if batch_id % self.full_every == 0),
            default=0,
        )
        return self._scan(
            [batch_id for batch_id in committed_ids if batch_id >= snapshot_id]
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in versions_df.columns
            if name not in (*self.keys, _BATCH_COLUMN)
        ]
        return versions_df.groupBy(*self.keys).agg(
            *(max_by(c, _BATCH_COLUMN).alias(c) for c in value_columns)
        )
