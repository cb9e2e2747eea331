"""Cross-validation workflow for any table with an id, a target and feature columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from wagecraft.layout import Layout
from wagecraft.models import reports, selection
from wagecraft.models.linear import LinearRegressor
from wagecraft.operators import cleaning
from wagecraft.operators.features import FeatureBuilder
from wagecraft.operators.metrics import PREDICTION
from wagecraft.operators.splits import FOLD
from wagecraft.plans import postings
from wagecraft.sources.output import Output


def out_of_fold(table: DataFrame, layout: Layout, output: Output) -> DataFrame:
    """Write an out-of-fold least-squares prediction for each row to ``estimates``.

    Categorical features are target-encoded, numeric features are used as is, and the layout's group
    statistics are added. Duplicate, incomplete, non-finite and invalid rows are dropped first.
    Folds are contiguous ranges of the order column, or of the ids if that column is absent. Raises
    an error if there are fewer rows than folds.
    """
    order_col = col(layout.order if layout.order in table.columns else layout.id)
    df = table.select(
        order_col.alias(layout.order), layout.id, *layout.features, layout.target
    )
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    finite_df = df.withColumns(
        {c: when(F.abs(c) < float("inf"), col(c)) for c in float_cols}
    )
    deduplicated_df = cleaning.drop_duplicates(finite_df, layout.order)
    clean_df, audit_df = postings.clean_and_audit(
        deduplicated_df, layout.training_rules
    )
    output.report("cleaning", audit_df)

    builder = FeatureBuilder(layout, encode_numbers=False)
    data = postings.TrainingData(postings.with_splits(clean_df, layout), builder)
    trial, fold_models = selection.fold_lines(
        LinearRegressor(*data.task), data.table, layout.folds
    )
    output.report("cross_validation", reports.build_fold_errors(output.spark, [trial]))
    fold_predictions = (
        when(col(FOLD) == fold, model.formula())
        for fold, model in enumerate(fold_models)
    )
    prediction = coalesce(*fold_predictions).alias(PREDICTION)
    predictions_df = data.table.select(
        layout.id, layout.target, *data.columns, FOLD, prediction
    )
    return output.table("estimates", predictions_df)
