"""End-to-end tests of the CLI jobs on synthetic CSV files with a custom schema."""

from pathlib import Path

import pandas as pd
import pytest

from wagecraft import cli
from wagecraft.models import catalogue
from wagecraft.models.forest import DecisionTree
from wagecraft.models.linear import LinearRegressor

COLUMN_ARGS = (
    "--id flatId --target rent --categories town kind --numbers floorArea --baseline-key town "
    "--fractional"
).split()
HEADER = "flatId,town,kind,floorArea"
FLATS = [(f"F{i}", "AB"[i % 2], "xyz"[i % 3], 20.5 + i % 7) for i in range(84)]
RENTS = [(flat_id, 100 * (town == "B") + 2 * area) for flat_id, town, _, area in FLATS]
FLATS_TO_SCORE = 2 * [("T1", "A", "x", 20.5)] + [
    ("T2", "B", "y", 24.5),
    ("T3", "A", "", 1),
]


def write_csv(path: Path, header: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([header, *(",".join(map(str, row)) for row in rows)]) + "\n"
    )


def read_exported_predictions(output_dir: Path) -> dict:
    predictions = pd.concat(
        map(pd.read_csv, (output_dir / "predictions").glob("*.csv"))
    )
    assert list(predictions) == ["flatId", "rent"]
    return dict(predictions.values.tolist())


@pytest.fixture
def inputs(tmp_path):
    write_csv(tmp_path / "flats.csv", HEADER, [*FLATS, FLATS[0], ("F99", "A", "x", -1)])
    write_csv(tmp_path / "rents.csv", "flatId,rent", [*RENTS, ("F99", 5)])
    write_csv(tmp_path / "new.csv", HEADER, FLATS_TO_SCORE)
    file_stems = {
        "train-features": "flats",
        "train-salaries": "rents",
        "test-features": "new",
    }
    return [f"--{option}={tmp_path / stem}.csv" for option, stem in file_stems.items()]


def test_best_model_is_reported_exported_and_scores_without_training_files(
    spark, inputs, tmp_path, monkeypatch
):
    def stub_candidates(*args):
        return {
            "line": LinearRegressor(*args),
            "stump": DecisionTree(*args, max_depth=1),
        }

    monkeypatch.setattr(catalogue, "production_candidates", stub_candidates)
    selection_dir = tmp_path / "first"
    scoring_dir = tmp_path / "later"
    cli.run(spark, ["select-model", *inputs, *COLUMN_ARGS, f"--output={selection_dir}"])

    cleaning_report = pd.read_parquet(
        selection_dir / "reports/training_cleaning"
    ).set_index("step_name")
    assert cleaning_report.removed.to_dict() == dict(
        loaded=0, duplicates=1, nulls=0, floor=1, rent=0
    )
    assert cleaning_report.remaining["rent"] == len(FLATS)
    cv_report = pd.read_parquet(selection_dir / "reports/cross_validation")
    assert cv_report.groupby("model_name").model_rank.first().to_dict() == {
        "line": 1,
        "stump": 2,
    }
    assert read_exported_predictions(selection_dir) == {"T1": 41.0, "T2": 149.0}

    scoring_args = [f"--model={selection_dir / 'model'}", f"--output={scoring_dir}"]
    cli.run(spark, ["score-model", inputs[-1], *COLUMN_ARGS, *scoring_args])
    assert read_exported_predictions(scoring_dir) == read_exported_predictions(
        selection_dir
    )


def test_job_infers_feature_columns_from_input_file(spark, inputs, tmp_path):
    column_args = ["--id=flatId", "--target=rent"]
    cli.run(spark, ["training-table", *inputs, *column_args, f"--output={tmp_path}"])
    training_df = pd.read_parquet(tmp_path / "training_table")
    assert list(training_df)[2:5] == ["town_enc", "kind_enc", "floor_area_enc"]
    assert len(training_df) == len(FLATS) + 1


def test_deploy_joins_labels_by_position(spark, inputs, tmp_path, monkeypatch):
    monkeypatch.setattr(catalogue, "tuned_boosting", LinearRegressor)
    write_csv(
        tmp_path / "rents.csv", "flatId,rent", [("unknown", rent) for _, rent in RENTS]
    )
    cli.run(spark, ["deploy", *inputs, *COLUMN_ARGS, f"--output={tmp_path}"])
    assert pd.read_parquet(tmp_path / "reports/training_shape").values.tolist() == [
        [len(FLATS), 5]
    ]
    assert (
        read_exported_predictions(tmp_path).items() >= {"T1": 41.0, "T2": 149.0}.items()
    )


def test_ingest_joins_across_deliveries_and_quarantines_malformed_lines(
    spark, tmp_path
):
    input_dir = tmp_path / "delivered"
    output_dir = tmp_path / "out"
    write_csv(
        input_dir / "1/train_features.csv", HEADER, [*FLATS[:2], ('"F7', "A", "x", 1)]
    )
    write_csv(input_dir / "1/train_salaries.csv", "flatId,rent", RENTS[:1])
    write_csv(input_dir / "2/train_salaries.csv", "flatId,rent", RENTS[:2])
    write_csv(input_dir / "2/test_features.csv", HEADER, FLATS_TO_SCORE)
    for _ in range(2):
        cli.run(
            spark,
            [
                "ingest",
                f"--deliveries={input_dir}/*/*",
                *COLUMN_ARGS,
                f"--output={output_dir}",
            ],
        )

    training_df = pd.read_parquet(output_dir / "clean_training").sort_values("flat_id")
    assert training_df.values.tolist() == [[*FLATS[i], RENTS[i][1]] for i in range(2)]
    assert sorted(pd.read_parquet(output_dir / "clean_test").flat_id) == ["T1", "T2"]
    [quarantined_row] = pd.read_parquet(output_dir / "quarantine").itertuples()
    assert quarantined_row.file_path.endswith("1/train_features.csv")
    assert (quarantined_row.line_no, quarantined_row.line_text) == (4, '"F7,A,x,1')


@pytest.mark.parametrize(
    ("command", "listed"),
    [
        ([], "select-model"),
        (["query"], "group_stats"),
        (["stream"], "stream_group_stats"),
    ],
)
def test_help_lists_available_commands(capsys, command, listed):
    with pytest.raises(SystemExit):
        cli.main([*command, "--help"])
    assert listed in capsys.readouterr().out
