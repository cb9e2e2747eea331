"""The queries that SQL cannot state, at full size: against plain NumPy or by held-out accuracy."""

import inspect

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.ahead import run_cases, selected_parameters
from tests.by_hand import mse
from tests.compare import connect_duckdb
from wagecraft.plans import exploration, feature_sets, quality
from wagecraft.plans.exploration_sql import BASELINE_ERRORS
from wagecraft.plans.postings_sql import (
    CATEGORIES,
    FEATURES,
    MODEL_FEATURES,
    STUDY_FEATURES,
    WITH_FEATURES,
)

KEY_COLUMNS = ["row_ord", "salary"]


def of(*queries):
    return pytest.mark.parametrize("query", queries)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def results(request, spark, small_dir, outputs):
    def run(query):
        writes = "output_dir" in inspect.signature(query).parameters
        return query(spark, small_dir, *[str(outputs / query.__name__)] * writes)

    return run_cases(
        run, reversed([given["query"] for given in selected_parameters(request)])
    )


@pytest.fixture
def written(result, outputs, query):
    """Reads a table that the query wrote beside its result."""
    return lambda name: pd.read_parquet(outputs / query.__name__ / name)


@pytest.fixture
def result(results, query):
    return results[query].result().toArrow().to_pandas()


class ReferenceTables:
    """The tables that the models learn from, as DuckDB derives them."""

    def __init__(self, data_dir):
        self.connection = connect_duckdb(data_dir)
        in_file_order = "JOIN splits USING (row_ord, salary) ORDER BY pos"
        self.clean, self.training, self.study = (
            self.sql(f"{WITH_FEATURES} FROM {name} {in_file_order}")
            for name in ("clean", "training", "study")
        )
        self.y, self.fold = (
            self.clean.salary.to_numpy(float),
            self.clean.fold.to_numpy(),
        )
        self.model_x = self.training[list(MODEL_FEATURES)].to_numpy(float)
        self.study_x = self.study[list(STUDY_FEATURES)].to_numpy(float)
        self.scoring = self.sql(f"{WITH_FEATURES} FROM scoring").set_index("row_ord")
        self.linear_prices = by_hand.fit_reference_elastic_net(self.model_x, self.y)(
            self.scoring[list(MODEL_FEATURES)]
        )
        self.baseline = self.sql(BASELINE_ERRORS).mse[0]

    def sql(self, text):
        return self.connection.sql(text).df()

    def fold_errors(self, x, *penalties):
        masks = [self.fold == k for k in range(5)]
        return [
            mse(
                by_hand.fit_reference_elastic_net(x[~m], self.y[~m], *penalties)(x[m]),
                self.y[m],
            )
            for m in masks
        ]

    def in_order(self, result):
        ordered = result.sort_values(KEY_COLUMNS, ignore_index=True)
        assert ordered[KEY_COLUMNS].equals(self.clean[KEY_COLUMNS])
        return ordered

    def assert_near_linear_prices(self, prices, correlation):
        shared = prices[self.linear_prices.index]
        assert (
            np.isfinite(prices).all() and shared.corr(self.linear_prices) > correlation
        )
        assert shared.mean() == pytest.approx(self.linear_prices.mean(), rel=0.1)


@pytest.fixture(scope="module")
def known(small_dir):
    return ReferenceTables(small_dir)


@of(quality.approx_feature_cardinality)
def test_cardinalities_are_close(result, known):
    train = known.sql("FROM train_features")
    assert len(result) == 9
    for feature, non_null, estimate in result.itertuples(index=False):
        values = train[list(CATEGORIES) if feature == "group" else [feature]].dropna()
        assert non_null == len(values)
        assert estimate == pytest.approx(len(values.drop_duplicates()), rel=0.03)


@of(exploration.approx_group_quartiles)
def test_sketched_quartiles_lie_at_the_right_ranks(result, known):
    salaries = known.clean.groupby("company_id").salary
    found = result.set_index("company_id")
    assert found.n.to_dict() == salaries.size().to_dict()
    for company, values in salaries:
        for name, share in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            estimate = found[name][company]
            below = (values < estimate).mean()
            up_to = (values <= estimate).mean()
            assert below - 0.001 <= share <= up_to + 0.001
    assert found.upper_fence.equals(found.q3 + 1.5 * (found.q3 - found.q1))


@of(exploration.sample_categories)
def test_twenty_whole_companies_are_sampled(result, known):
    expected = known.clean[known.clean.company_id.isin(result.company_id)][list(result)]
    assert result.company_id.nunique() == 20
    assert sorted(result.values.tolist()) == sorted(expected.values.tolist())


@of(exploration.describe_sampled_companies)
def test_sampled_companies_are_described_and_ranked(result, known):
    found = result.set_index("company_id")
    expected = known.clean.groupby("company_id").salary.describe().loc[found.index]
    assert len(found) == 20
    assert found.iloc[:, :-1].to_numpy() == pytest.approx(
        expected.to_numpy(), nan_ok=True
    )
    assert (
        found.mean_rank.tolist()
        == expected["mean"].rank(method="min", ascending=False).tolist()
    )


def reference_features(train, rows):
    salaries = train.groupby(list(CATEGORIES)).salary
    groups = salaries.describe().drop(columns=["count", "std"])
    groups["upper"] = groups["75%"] + 1.5 * (groups["75%"] - groups["25%"])
    encoded = {
        name: rows[name].map(train.groupby(name).salary.mean()) for name in FEATURES
    }
    return rows.join(groups, on=list(CATEGORIES))[list(groups)].assign(**encoded)


@of(feature_sets.compare_feature_sets)
def test_each_feature_set_is_learned_from_the_other_folds(result, known):
    rows = known.clean.assign(pair=known.clean.major + "\n" + known.clean.industry)
    other_categories = {
        "merged": [*CATEGORIES[:3], "pair"],
        "no_company": CATEGORIES[1:],
    }
    assert len(result) == 25
    for name, fold, n_fitted, n, error, mean_error in result.itertuples(index=False):
        train = rows[known.fold != fold]
        own = rows[known.fold == fold]
        if name == "no_outliers":
            q1, q3 = train.salary.quantile([0.25, 0.75])
            train = train[train.salary <= q3 + 1.5 * (q3 - q1)]
        x = rows[list(FEATURES[5:])].astype(float)
        for category in other_categories.get(name, CATEGORIES):
            x[category] = rows[category].map(train.groupby(category).salary.mean())
        if name == "statistics":
            x = x.join(reference_features(train, rows).iloc[:, :7])
        line = by_hand.fit_reference_elastic_net(
            x.loc[train.index].values, train.salary.values
        )
        new = x.loc[own.index]
        assert (n_fitted, n) == (len(train), len(own))
        assert error == pytest.approx(
            mse(line(new.fillna(new.mean()).values), own.salary)
        )
        assert mean_error == pytest.approx(
            result.mse[result.feature_set == name].mean()
        )
