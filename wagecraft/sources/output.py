"""Write a job's tables, reports, models and exports to its output directory."""

from __future__ import annotations

import logging

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wagecraft.layout import Layout, to_header_name
from wagecraft.runtime import fresh_folder

log = logging.getLogger(__name__)

# RFC 4180 quoting, with leading and trailing whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def log_report(name: str, report_df: DataFrame) -> DataFrame:
    """Collect and log a report. Reports have only a few rows regardless of input size."""
    arrow_table = report_df.toArrow()
    for row in arrow_table.to_pylist():
        log.info(
            "%s: %s", name, ", ".join(f"{key}={value}" for key, value in row.items())
        )
    return report_df.sparkSession.createDataFrame(arrow_table, report_df.schema)


class Output:
    """Writes each result to its own subdirectory, overwriting that result from any previous run.

    Nothing else in ``output_dir`` is modified. If it is omitted, a new path is generated and logged.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = output_dir or fresh_folder(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        log.info("wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Log a report and write it under ``reports/``."""
        local_df = log_report(name, report_df)
        local_df.coalesce(1).write.parquet(
            self.path(f"reports/{name}"), mode="overwrite"
        )
        return local_df

    def model(self, name: str, model: MLWritable) -> str:
        """Save a model and return its path."""
        model.write().overwrite().save(self.path(name))
        return self.path(name)

    def export_predictions(self, predictions: DataFrame, layout: Layout) -> None:
        """Write the id and target columns as CSV part files with headers under ``predictions/``."""
        columns = [
            col(name).alias(to_header_name(name)) for name in (layout.id, layout.target)
        ]
        path = self.path("predictions")
        predictions.select(*columns).write.csv(path, mode="overwrite", **CSV_DIALECT)
        log.info("wrote %s", path)

    def exported_predictions(self, layout: Layout) -> DataFrame:
        """Read the predictions back from the exported CSV part files."""
        # Use a null sentinel that matches no real text, so a quoted empty id is not read as null.
        return self.spark.read.csv(
            self.path("predictions"),
            schema=f"{to_header_name(layout.id)} string, {to_header_name(layout.target)} double",
            multiLine=True,
            nullValue="\uffff\uffff",
            mode="FAILFAST",
            **CSV_DIALECT,
        ).toDF(layout.id, layout.target)
