import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import by_hand
from tests.by_hand import FEATURES, to_dataframe, collect_predictions
from wagecraft.models import linear
from wagecraft.models.linear import LinearModel, LinearRegressor


@pytest.mark.parametrize(("l1", "l2"), [(0, 0), (1, 0), (0.5, 0.5), (0, 3), (1e6, 0)])
@pytest.mark.parametrize("third", ["collinear", "constant"])
def test_predictions_match_reference_elastic_net(spark, third, l1, l2):
    x, y = by_hand.sample(300)
    x[:, 2] = 2.5 * x[:, 0] - 1.5 * x[:, 1] if third == "collinear" else 0.1
    df = to_dataframe(spark, x, y)
    predictions = collect_predictions(
        LinearRegressor(FEATURES, "y", l1, l2).fit(df), df
    )
    assert predictions == pytest.approx(
        by_hand.fit_reference_elastic_net(x, y, l1, l2)(x), abs=1e-7
    )


def test_predictions_are_invariant_to_feature_scale_and_offset(spark):
    x, y = by_hand.sample(300)
    df = to_dataframe(spark, x * [1e-7, 1e7, 1] + [0, 0, 1e8], y)
    predictions = collect_predictions(LinearRegressor(FEATURES, "y").fit(df), df)
    assert predictions == pytest.approx(
        by_hand.fit_reference_elastic_net(x, y)(x), abs=1e-6
    )


def test_rows_with_nulls_are_excluded_from_fit_and_prediction(spark, tmp_path):
    x, y = by_hand.sample(50)
    df = to_dataframe(spark, x, y).withColumn("a", when(col("id") > 0, col("a")))
    LinearRegressor(FEATURES, "y").fit(df).save(str(tmp_path / "model"))
    predictions = collect_predictions(LinearModel.load(str(tmp_path / "model")), df)
    assert np.isnan(predictions[0])
    assert predictions[1:] == pytest.approx(
        by_hand.fit_reference_elastic_net(x[1:], y[1:])(x[1:])
    )


def test_fit_accepts_single_row_and_rejects_empty_input(spark):
    df = to_dataframe(spark, np.ones((1, 3)), np.array([7.0]))
    assert collect_predictions(LinearRegressor(FEATURES, "y", l1=1).fit(df), df) == [
        7.0
    ]
    with pytest.raises(ValueError, match="no complete rows"):
        LinearRegressor(FEATURES, "y").fit(df.where("id < 0"))


def test_lasso_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(linear, "_MAX_CHECKS", 2)
    monkeypatch.setattr(linear, "_OPTIMALITY_TOLERANCE", -1)
    with pytest.raises(ArithmeticError, match="unsettled after 100 sweeps"):
        LinearRegressor(FEATURES, "y", l1=1).fit(
            to_dataframe(spark, *by_hand.sample(50))
        )
