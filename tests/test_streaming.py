"""Tests for streaming queries with incremental input and recovery from a mid-batch stop."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.compare import assert_rows_equal
from wagecraft.operators.joins import BROADCAST_SETTING
from wagecraft.plans import (
    encoding_sql,
    exploration_sql,
    quality_sql,
    streams,
    streams_sql,
)
from wagecraft.streaming.batch_tables import UpsertTable

STREAMS = {
    streams.stream_clean_postings: (["test_features"], streams_sql.CLEAN_POSTINGS),
    streams.stream_score_postings: (
        ["test_features"],
        streams_sql.STREAMING_PREDICTIONS,
    ),
    streams.stream_target_means: (["train_salaries"], encoding_sql.TARGET_MEANS),
    streams.stream_group_stats: (["train_salaries"], exploration_sql.GROUP_STATISTICS),
    streams.stream_attach_labels: (
        ["train_features", "train_salaries"],
        quality_sql.LABELS_BY_ID,
    ),
}
NUM_CHUNKS = 3


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last commit file to simulate a stop between a batch's writes and its commit."""
    last_commit = max(output_dir.glob("*/progress/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {query: tmp_path_factory.mktemp(query.__name__) for query in STREAMS}


def test_upsert_table_writes_only_deltas_between_snapshots(spark, frame, tmp_path):
    schema = "key string, value long"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], full_every=3)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [], [("a", 6)]]
    for batch_id, rows in enumerate(batches):
        table.write(frame(schema, rows), batch_id)
    row_counts = [
        pq.read_table(tmp_path / f"batch_no={i}").num_rows for i in range(len(batches))
    ]
    assert row_counts == [2, 1, 1, 3, 0, 1]
    assert_rows_equal(table.read(), [("a", 6), ("b", 4), ("c", 3)])
    assert_rows_equal(table.read(before=3), [("a", 2), ("b", 1), ("c", 3)])

    (tmp_path / "batch_no=5" / "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [("a", 2), ("b", 4), ("c", 3)])
