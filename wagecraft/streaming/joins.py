"""Stream-stream join that handles key skew appearing on either side at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from wagecraft.operators.joins import fits_broadcast, materialize_lookup
from wagecraft.operators.skew import skew_join
from wagecraft.runtime import scratch_scope, union
from wagecraft.streaming.arrivals import run_available_now
from wagecraft.streaming.batch_tables import BatchTable


def update_joined_table(
    left_df: DataFrame, right_df: DataFrame, join_key: str, base_dir: str
) -> DataFrame:
    """Incrementally inner join two streams and return all joined rows so far.

    Rows match regardless of how far apart they arrive. Spark's built-in stream-stream join pins
    each key to one state partition. Storing the history in tables instead lets each batch detect
    and salt the keys that are currently hot.
    """
    spark = left_df.sparkSession
    streams = {"left": left_df, "right": right_df}
    history_tables = {
        side: BatchTable(spark, f"{base_dir}/{side}", stream_df.schema.toDDL())
        for side, stream_df in streams.items()
    }
    joined_table = BatchTable(
        spark, f"{base_dir}/table", left_df.join(right_df, join_key).schema.toDDL()
    )

    def prefilter_history(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Drop unmatched history rows before the shuffle if the new keys can be broadcast."""
        keys_df, size = materialize_lookup(new_df.select(join_key).distinct())
        if fits_broadcast(spark, size):
            return history_df.join(broadcast(keys_df), join_key, "left_semi")
        return history_df

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for side, table in history_tables.items():
            table.write(
                batch_df.where(col(side).isNotNull()).select(f"{side}.*"), batch_id
            )
        new_left_df, new_right_df = (
            table.read_batch(batch_id) for table in history_tables.values()
        )
        join_inputs = [(new_left_df, new_right_df)]
        with scratch_scope(spark):
            if batch_id:
                join_inputs = [
                    (
                        new_left_df,
                        prefilter_history(
                            history_tables["right"].read(before=batch_id + 1),
                            new_left_df,
                        ),
                    ),
                    (
                        prefilter_history(
                            history_tables["left"].read(before=batch_id), new_right_df
                        ),
                        new_right_df,
                    ),
                ]
            joined_table.write(
                union(skew_join(*pair, [join_key]) for pair in join_inputs), batch_id
            )

    tagged_dfs = [
        stream_df.select(struct("*").alias(side)) for side, stream_df in streams.items()
    ]
    combined_df = tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)
    run_available_now(
        spark, combined_df.writeStream.foreachBatch(process_batch), base_dir
    )
    return joined_table.read()
