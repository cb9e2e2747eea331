"""Regression error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

PREDICTION = "prediction"


def mean_squared_error(target: str, prediction: str = PREDICTION) -> Column:
    """Return the ``mse`` aggregate, ignoring rows with a null prediction."""
    return avg((col(prediction) - col(target)) ** 2).alias("mse")


def error_metrics(target: str, prediction: str = PREDICTION) -> list[Column]:
    """Return the ``n``, ``mse`` and ``mae`` aggregates; errors are null without predictions."""
    mae = avg(F.abs(col(prediction) - col(target))).alias("mae")
    return [count("*").alias("n"), mean_squared_error(target, prediction), mae]
