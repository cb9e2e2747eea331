"""Batch scoring and offer auditing with a saved salary model. No training is performed."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from wagecraft.jobs import prepare, price
from wagecraft.operators.features import FILLED
from wagecraft.operators.metrics import PREDICTION
from wagecraft.operators.profiling import FEATURE_VALUE_KEYS, unpivot_features
from wagecraft.plans import postings
from wagecraft.runtime import materialize
from wagecraft.sources.output import Output
from wagecraft.sources.tables import Inputs


def price_postings(inputs: Inputs, output: Output, model: PipelineModel) -> DataFrame:
    """Score and export the clean test postings without reading the training tables."""
    scored_df = model.transform(prepare.clean_test(inputs, output))
    prepare.report_filled(scored_df, output)
    return price.publish(scored_df, inputs.layout, output, FILLED, rounded=True)


def audit_offers(inputs: Inputs, output: Output, model: PipelineModel) -> DataFrame:
    """Write predictions and residuals to ``offers``, and errors by feature value to ``audit``."""
    layout = inputs.layout
    target = col(inputs.layout.target)
    residual = col("gap")
    scored_df = model.transform(materialize(postings.clean_training(inputs))).select(
        layout.id,
        *layout.features,
        target,
        col(PREDICTION).alias("estimate"),
        (target - col(PREDICTION)).alias("gap"),
        (target - col(f"{layout.baseline_key}_enc")).alias("baseline_gap"),
        FILLED,
    )
    offers_df = output.table("offers", scored_df)
    unpivoted_df = unpivot_features(
        offers_df, layout.features, "gap", "baseline_gap", FILLED, overall=True
    )
    audit_df = unpivoted_df.groupBy(*FEATURE_VALUE_KEYS).agg(
        count("*").alias("n"),
        count_if(FILLED).alias("n_filled"),
        count_if(residual < 0).alias("n_below"),
        avg(residual).alias("mean_gap"),
        avg(residual * residual).alias("mse"),
        avg(F.abs(residual)).alias("mae"),
        avg(col("baseline_gap") ** 2).alias("baseline_mse"),
    )
    return output.table("audit", audit_df)
