"""Tests for the workflow on custom schemas and for table-backed models, using synthetic data."""

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from wagecraft import cli
from wagecraft.models.tabled import TableBackedEnsemble


def reference_statistics(df, prefix, keys, target):
    stats = df.groupby(keys)[target].describe()
    stats["upper"] = stats["75%"] + 1.5 * (stats["75%"] - stats["25%"])
    renamed = stats.rename(columns={"25%": "q1", "50%": "median", "75%": "q3"})
    features = renamed["mean min q1 median q3 upper max".split()].add_prefix(
        f"{prefix}_"
    )
    return df.join(features, on=keys)[list(features)]


def test_cli_configures_minimums_statistics_and_folds(spark, tmp_path):
    rows = [(f"D{i:02}", "NS"[i % 2], i % 9 - 4, 50 + 3 * (i % 9)) for i in range(45)]
    pd.DataFrame(rows, columns=["day", "shop", "warmth", "sales"]).to_parquet(
        tmp_path / "days"
    )
    base_args = f"validate --table={tmp_path}/days --id=day --target=sales --output={tmp_path}/out"
    cli.run(
        spark,
        f"{base_args} --minimum warmth=-2 --statistics local=shop --folds=3".split(),
    )

    estimates = pd.read_parquet(tmp_path / "out/estimates")
    assert (
        len(estimates) == 35
        and estimates.warmth.min() == -2
        and "local_median" in estimates
    )
    assert estimates.prediction.to_numpy() == pytest.approx(estimates.sales.to_numpy())
    assert pd.read_parquet(tmp_path / "out/reports/cross_validation").n.tolist() == [
        12,
        12,
        11,
    ]


@pytest.mark.parametrize(
    ("root", "complaint"),
    [
        (("unknown", 1.0, 1, 2, None), "none of the model's features"),
        (("a", None, 1, 2, None), "missing or infinite"),
        (("a", 1.0, 0, 2, None), "not a later node"),
        (("a", 1.0, 1, 3, None), "not a later node"),
    ],
)
def test_rejects_malformed_stored_tree(spark, root, complaint):
    trees_df = spark.createDataFrame(
        made_up.trees([root, made_up.leaf(1), made_up.leaf(2)])
    )
    with pytest.raises(ValueError, match=f"tree 0 is broken: .*{complaint}"):
        TableBackedEnsemble(["a"], trees_df)
