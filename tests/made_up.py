"""Small job posting tables for tests. All rows and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wagecraft import POSTINGS
from wagecraft.operators.features import STATISTICS

POSTING_SCHEMA = pa.schema(
    [("row_ord", pa.int64())]
    + [(name, pa.string()) for name in (POSTINGS.id, *POSTINGS.categories)]
    + [(name, pa.int64()) for name in POSTINGS.numbers]
)
SALARY_SCHEMA = pa.schema(
    [("row_ord", pa.int64()), ("job_id", pa.string()), ("salary", pa.int64())]
)
LINE_SCHEMA = pa.schema(
    [
        ("line_id", pa.int64()),
        ("delivery_id", pa.int64()),
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ]
)

POSTING_HEADER = (
    "jobId,companyId,jobType,degree,major,industry,yearsExperience,milesFromMetropolis"
)

# Strings that differ only in case, whitespace or Unicode normalization, or that could be
# mistaken for null markers, reserved values or CSV syntax.
EDGE_CASE_TEXTS = (
    *("", " ", "all", "NA", "web", "WEB ", "a,b", 'a"b'),
    *("é", "é", "～", "\U0001f600"),
)

DELIVERED_FILES = {
    (1, "train_features.csv"): [
        "\ufeff" + POSTING_HEADER,
        "A,CO1,CEO,NONE,NONE,OIL,3,4",
        "A,CO1,CEO,NONE,NONE,OIL, +03.0 ,4",
        '"B,""1""",CO1,CEO,NONE,"",OIL,3,4',
        '"B,""2""",CO1,CEO,NONE, x ,OIL,"3",4',
        "C,CO1,CEO,NONE,NONE,OIL,12.5,1e3",
        "D,CO1,CEO,NONE,NONE,OIL,1234567890123456789,-1",
        "E,CO1,CEO",
        "F,CO1,CEO,NONE,NONE,OIL,3,4,",
        'G,"CO1,CEO,NONE,NONE,OIL,3,4',
        'H,C"O1,CEO,NONE,NONE,OIL,3,4',
        'I,"CO1"x,CEO,NONE,NONE,OIL,3,4',
        "",
        " ",
        POSTING_HEADER,
    ],
    (1, "train_salaries.csv"): [
        "jobId,salary",
        "A,100",
        "A,100",
        "A,0",
        "NA,5",
        "C,nan",
        "E,1,2",
    ],
    (2, "train_salaries.csv"): [
        '"jobId","salary","note"',
        "A,120",
        '"B,""2""",7',
        "A,1,late",
    ],
    (2, "test_features.csv"): [
        POSTING_HEADER,
        "T,CO9,CEO,NONE,NONE,OIL,0,0",
        "U,n/a,,,,,,",
    ],
    (3, "notes.csv"): ["a,b", "1,.5", "-2,3."],
    (4, "test_features.csv"): ['job"Id', "T,CO9,CEO,NONE,NONE,OIL,0,0"],
    (5, "test_features.csv"): ["\ufeff", "V,CO9,CEO,NONE,NONE,OIL,0,0"],
    (6, "train_salaries.csv"): ["jobId,salary"],
}


def _table(rows: Sequence[Sequence], schema: pa.Schema) -> pa.Table:
    """Build a table of shuffled rows, prepending an ordering column with very large gaps."""
    numbered_rows = [
        (3 * i - 20 + i // 50 * 10**15, *row) for i, row in enumerate(rows)
    ]
    random.Random(0).shuffle(numbered_rows)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in numbered_rows], schema
    )


def leaf(value: float) -> tuple:
    return None, None, None, None, value


def trees(*node_lists: list[tuple]) -> pa.Table:
    """Build a saved-trees table from node lists. The first tree has weight 1.0, the rest 0.1."""
    child_fields = [("left_node", pa.int32()), ("right_node", pa.int32())]
    split_fields = [
        ("feature", pa.string()),
        ("threshold", pa.float64()),
        *child_fields,
    ]
    nodes = pa.array(
        node_lists, pa.list_(pa.struct([*split_fields, ("leaf_value", pa.float64())]))
    )
    weights = [1.0] + [0.1] * (len(nodes) - 1)
    return pa.table({"tree_no": range(len(nodes)), "weight": weights, "nodes": nodes})


def _build_model_tables() -> dict[str, pa.Table]:
    """Build lookup tables with partial coverage and trees whose thresholds equal lookup values."""
    group = dict(
        zip(POSTINGS.categories, ("CO1", "CEO", "NONE", "NONE", "OIL"), strict=True)
    )
    known_values = [
        *group.items(),
        ("company_id", "CO2"),
        *((name, "3") for name in POSTINGS.numbers),
    ]
    encodings = [
        {"feature": feature, "feature_value": value, "mean_salary": 60.0 + i}
        for i, (feature, value) in enumerate(known_values)
    ]
    split_nodes = [("company_id_enc", 60.0, 4, 1, None), ("group_q1", 50.0, 2, 3, None)]
    return {
        "saved_encodings": pa.Table.from_pylist(encodings),
        "saved_group_stats": pa.Table.from_pylist(
            [group | dict.fromkeys(STATISTICS, 50.0)]
        ),
        "saved_trees": trees([leaf(65)], [*split_nodes, leaf(-31), leaf(7), leaf(42)]),
    }


def _generate_posting(rng: random.Random, job_id: str) -> list:
    common_values = (
        ("CO1", "CO2", "CO10"),
        ("CEO", "JUNIOR"),
        ("NONE", "PHD"),
        ("NONE",),
        ("OIL", "WEB"),
    )
    categories = [
        rng.choice(EDGE_CASE_TEXTS if rng.random() < 0.04 else values)
        for values in common_values
    ]
    row = [
        job_id,
        *categories,
        rng.randint(-1, 24),
        rng.choice([-1, *range(0, 100, 3), 10**6]),
    ]
    return [None if rng.random() < 0.01 else value for value in row]


def write_tables(directory: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)
