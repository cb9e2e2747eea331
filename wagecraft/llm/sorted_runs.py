"""An LSM-style table stored as levels of runs, each bucketed and sorted by the same key.

Appending a batch writes only that batch. When a level reaches ``fanout`` runs, they are compacted
into one run at the next level, so each row is rewritten a logarithmic number of times and reads
scan few runs. All runs share the same bucketing, so Spark can sort-merge join them without a
shuffle or sort.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from wagecraft.operators.joins import materialize_lookup
from wagecraft.runtime import create_local_dataframe, overridden, union
from wagecraft.sources import files

_BUCKETED_SCAN_CONF = {
    # Lets the planner use the sort order of a bucket that consists of a single sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Spark 4.1 would otherwise wrongly assume that a union of bucketed scans preserves bucketing.
    "spark.sql.unionOutputPartitioning": "false",
}


class SortedRunStore:
    """Stores rows of the DDL ``schema`` in ``folder``, aggregated per key with ``merge_exprs``.

    A batch is committed only when the manifest listing its run is published, so an interrupted
    write leaves the table unchanged. A new table has one bucket per shuffle partition of the
    session.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        merge_exprs: Sequence[Column],
        fanout: int,
    ) -> None:
        if fanout < 2:
            raise ValueError(
                "A level must hold at least two runs before it is compacted"
            )
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = key
        self._merge = merge_exprs
        self._fanout = fanout
        self._written: set[str] = set()
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.batches: list[str] = []
        self.levels: list[list[str]] = [[]]
        if manifest_paths := files.glob_paths(spark, f"{folder}/manifests/*.json"):
            manifest = json.loads(files.read(spark, manifest_paths[-1]))
            self._buckets = manifest["buckets"]
            self.batches = manifest["batches"]
            self.levels = manifest["levels"]

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in any run."""
        for run_df in self._runs():
            df = df.join(run_df.hint("merge"), self._key, "left_anti")
        return df

    def lookup(self, condition: Column) -> tuple[DataFrame, int]:
        """Return a scratch table of merged rows matching ``condition``, and its size in bytes."""
        merged_df = self._unite(
            self._runs() or [create_local_dataframe(self._spark, [], self._schema)]
        )
        with overridden(self._spark, _BUCKETED_SCAN_CONF):
            return materialize_lookup(merged_df.where(condition))

    def add(self, batch_id: str, parts: Sequence[DataFrame]) -> None:
        """Merge ``parts`` into a new run for ``batch_id``, then compact any full levels."""
        levels = [list(level) for level in self.levels]
        levels[0].append(self._write(self._unite(parts)))
        for depth, level in enumerate(levels):
            if len(level) >= self._fanout:
                compacted_run_id = self._write(
                    self._unite([self._open(run_id) for run_id in level])
                )
                if depth + 1 == len(levels):
                    levels.append([])
                levels[depth + 1].append(compacted_run_id)
                level.clear()
        self._publish([*self.batches, batch_id], levels)
        # Keep runs from earlier sessions, since concurrent readers may still be using them.
        for run_id in self._written.difference(*levels):
            files.remove(self._spark, self._path(run_id))
            self._written.remove(run_id)

    def _publish(self, batches: list[str], levels: list[list[str]]) -> None:
        manifest = json.dumps(
            {"buckets": self._buckets, "batches": batches, "levels": levels}
        )
        path = f"{self._folder}/manifests/{len(batches):09d}.json"
        if not files.publish(self._spark, path, manifest.encode()):
            raise RuntimeError(
                f"Another writer has added to {self._folder}; open it again"
            )
        self.batches, self.levels = batches, levels

    def _unite(self, parts: Sequence[DataFrame]) -> DataFrame:
        return union(parts).groupBy(self._key).agg(*self._merge)

    def _runs(self) -> list[DataFrame]:
        return [
            self._open(run_id) for level in reversed(self.levels) for run_id in level
        ]

    def _path(self, run_id: str) -> str:
        return f"{self._folder}/runs/{run_id}"

    def _write(self, df: DataFrame) -> str:
        run_id = uuid.uuid4().hex
        writer = df.repartition(self._buckets, self._key).write.format("parquet")
        writer = writer.bucketBy(self._buckets, self._key).sortBy(self._key)
        with self._catalog_entry() as table_name, overridden(
            self._spark, _BUCKETED_SCAN_CONF
        ):
            writer.saveAsTable(table_name, path=self._path(run_id))
        self._written.add(run_id)
        return run_id

    def _open(self, run_id: str) -> DataFrame:
        with self._catalog_entry() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({self._schema}) USING parquet "
                f"CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {self._buckets} BUCKETS "
                "LOCATION :path",
                args={"path": self._path(run_id)},
            )
            return self._spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only reads bucketing metadata from the catalog. Dropping an external table leaves its
        files in place.
        """
        table_name = f"wagecraft_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
