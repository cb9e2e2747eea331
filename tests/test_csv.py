"""Tests for reading and writing CSV. All lines, including malformed ones, are synthetic."""

import csv
import gzip
import itertools
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StringType

from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from wagecraft import POSTINGS
from wagecraft.functions import csv_fields
from wagecraft.operators.joins import attach_by_position
from wagecraft.sources import csv_records
from wagecraft.sources.csv_lines import read_lines
from wagecraft.sources.output import Output
from wagecraft.sources.tables import read_table


def reference_split_fields(line):
    """Split a CSV line into fields with a state machine, returning None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char if state == "quoted" else ""
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser(frame):
    lines = [
        "".join(chars) for n in range(8) for chars in itertools.product('a,"', repeat=n)
    ]
    lines += [
        '"a"\n',
        "a\n",
        '"\n",b',
        ' "a"',
        '"' + 'x"",' * 20_000 + '",' + "y," * 20_000,
    ]
    split_df = frame("line string", zip(lines)).select(
        "line", csv_fields.split_fields(col("line"))
    )
    assert_rows_equal(
        split_df, [(line, reference_split_fields(line)) for line in lines]
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            StringType(),
            {"NONE": "NONE", "NA": None, "": None, " NA": " NA", "Null": "Null"},
        ),
        (
            LongType(),
            {" 12 ": 12, "+12": 12, "0012": 12, "-12.0": -12, "9" * 18: 10**18 - 1},
        ),
        (
            LongType(),
            dict.fromkeys(
                ["12.5", "12.00", "12+", "\t12", "12\n", "1" * 19, "1e3", "+"]
            ),
        ),
        (
            DoubleType(),
            {" 1.5": 1.5, "-.5e1": -5.0, "3.": 3.0, "nan": None, "inf": None},
        ),
    ],
)
def test_parse_field_casts_to_data_type(frame, data_type, expected):
    raw_df = frame("text string", zip(expected))
    parsed_df = raw_df.select("text", csv_fields.parse_field(col("text"), data_type))
    assert_rows_equal(parsed_df, expected.items())


def test_lines_are_numbered_across_splits_and_files(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 500)
    setting("spark.sql.files.openCostInBytes", 0)
    line_counts = {"a": 700, "b": 3, "c": 9}
    files = {
        name: [f"{name}-{i}" for i in range(count)]
        for name, count in line_counts.items()
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    ordered_lines = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], 1)
    ]
    lines = read_lines(spark, str(tmp_path)).drop("file_path")
    assert_rows_equal(
        lines, [(line_id, *line) for line_id, line in enumerate(ordered_lines)]
    )


def test_resolves_columns_by_header_and_keeps_malformed_lines_as_null_rows(
    spark, tmp_path, caplog
):
    path = tmp_path / "pay.csv.gz"
    path.write_bytes(gzip.compress(b'salary,note,jobId\n7,x,A\n\n8,"y,B\nNA,,C\n'))
    df = read_table(spark, str(path), POSTINGS.label_schema, "row_ord")
    ordered_rows = collect_rows(df.orderBy("row_ord").drop("row_ord"))
    assert ordered_rows == [("A", 7), (None, None), ("C", None)]
    assert "1 malformed lines" in caplog.text


def test_quoted_newlines_do_not_split_records(spark, setting, monkeypatch, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 300)
    monkeypatch.setattr(csv_records, "_STRETCH_LINES", 7)
    ids = ["plain", "two\nlines", "\n", 'a "b"\r\n\nc,', 'x\n"y"\nz', "cr\ralone"]
    rows = [(ids[i % len(ids)], i) for i in range(120)]
    with open(tmp_path / "pay.csv", "w", newline="") as file:
        csv.writer(file).writerows([("jobId", "salary"), *rows])
    df = read_table(spark, str(tmp_path / "pay.csv"), POSTINGS.label_schema, "row_ord")
    joined_df = attach_by_position(df.drop("salary"), df, "salary", "row_ord")
    assert_rows_equal(joined_df.drop("row_ord"), [(i, job_id, i) for job_id, i in rows])


def test_single_line_records_are_not_shuffled(spark, monkeypatch, tmp_path):
    plans = []
    original_materialize = csv_records.materialize

    def spy_materialize(df):
        materialized_df = original_materialize(df)
        if materialized_df.count() > 500:
            plans.append(get_query_plan(df))
        return materialized_df

    monkeypatch.setattr(csv_records, "materialize", spy_materialize)
    (tmp_path / "pay.csv").write_text('jobId,salary\n"two\nlines",2\n' + "A,1\n" * 500)
    records_df = csv_records.read_records(spark, str(tmp_path / "pay.csv"))
    assert records_df.count() == 502
    assert not any(
        "hashpartitioning" in plan for plan in [*plans, get_query_plan(records_df)]
    )


def test_record_can_span_any_number_of_lines(spark, tmp_path):
    rows = [("A", 1), ('a "b",\r\n\n' * 35_000, 2), ("C", 3)]
    with open(tmp_path / "pay.csv", "w", newline="") as file:
        csv.writer(file).writerows([("jobId", "salary"), *rows])
    df = read_table(spark, str(tmp_path / "pay.csv"), POSTINGS.label_schema, "row_ord")
    assert df.count() == len(rows)
    assert collect_rows(df.orderBy("row_ord").drop("row_ord")) == rows


def test_lines_are_merged_only_into_well_formed_records(spark, tmp_path):
    short_lines = [
        "".join(chars) for n in range(4) for chars in itertools.product('a,"', repeat=n)
    ]
    balanced, unbalanced = (
        [line for line in short_lines if line.count('"') % 2 == parity]
        for parity in (0, 1)
    )
    groups = [
        *itertools.product(unbalanced, balanced, unbalanced),
        ('"never', "closed"),
    ]
    (tmp_path / "all.csv").write_text("\n".join(itertools.chain(*groups)))
    expected = []
    for group in groups:
        expected += (
            ["\n".join(group)] if reference_split_fields("\n".join(group)) else group
        )
    records_df = csv_records.read_records(spark, str(tmp_path / "all.csv"))
    assert collect_rows(records_df.orderBy("line_id").select("line_text")) == list(
        zip(expected)
    )


def test_positional_join_rejects_records_split_by_unmatched_quote(spark, tmp_path):
    (tmp_path / "pay.csv").write_text('jobId,salary\n"A,1\n"two\nlines",2\nC,3\n')
    df = read_table(spark, str(tmp_path / "pay.csv"), POSTINGS.label_schema, "row_ord")
    with pytest.raises(ValueError, match="positions of records in doubt"):
        attach_by_position(df.drop("salary"), df, "salary", "row_ord")


def test_rejects_missing_column(spark, tmp_path):
    (tmp_path / "pay.csv").write_text("jobId,wage\nA,1\n")
    with pytest.raises(ValueError, match=r"lacks the columns \['salary'\]"):
        read_table(spark, str(tmp_path / "pay.csv"), POSTINGS.label_schema, "row_ord")


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("jobId,salary\nA,1\n")
    (tmp_path / "b.csv").write_text("salary,jobId\n1,B\n")
    with pytest.raises(ValueError, match="one readable header"):
        read_table(spark, str(tmp_path / "*.csv"), POSTINGS.label_schema, "row_ord")


EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from('a ,"\\#\n\r\t') | st.characters(codec="utf-8"), max_size=6
)
PRICE_STRATEGY = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT_STRATEGY, PRICE_STRATEGY), min_size=50, max_size=200
    )
)
@example(
    [("", None), ("", 1.0), (None, 2.0), ("jobId", None), (" ", None), ("a\r\nb", 1e-9)]
)
@example([])
def test_exported_predictions_round_trip(spark, frame, rows):
    writer = Output(spark)
    writer.export_predictions(frame("job_id string, salary double", rows), POSTINGS)
    assert_rows_equal(writer.exported_predictions(POSTINGS), rows)


def test_export_overwrites_only_previous_export(spark, frame, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    writer = Output(spark, str(tmp_path))
    for rows in ([("A", 1.0), ("B", 2.0)], [("C", None)]):
        writer.export_predictions(frame("job_id string, salary double", rows), POSTINGS)
    [part_file] = Path(writer.path("predictions")).glob("*.csv")
    assert part_file.read_text() == "jobId,salary\nC,\n"
    assert (tmp_path / "notes.txt").read_text() == "keep me"
