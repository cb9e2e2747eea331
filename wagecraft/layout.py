"""Column roles and validation rules for a dataset."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from wagecraft.functions.numbers import quote_identifier


@dataclass(frozen=True)
class Minimum:
    """Validation rule that sets ``lowest`` as the bound for ``column``, exclusive if ``strict``."""

    name: str
    column: str
    lowest: float | None
    strict: bool = False

    def holds(self) -> Column:
        """Return a condition that is true if the value satisfies the lower bound or is null."""
        if self.lowest is None:
            return lit(True)
        quoted_col = quote_identifier(self.column)
        op = ">" if self.strict else ">="
        return expr(f"{quoted_col} IS NULL OR {quoted_col} {op} {self.lowest}")


class Grouping(NamedTuple):
    """Specification of target statistics grouped by ``keys``, named ``<prefix>_mean`` and so on."""

    prefix: str
    keys: tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    """The column roles of a regression problem.

    ``order`` is the column holding the rows' file order. ``baseline_key`` is the categorical column
    whose target mean is the baseline prediction. Numeric columns are integers unless ``fractional``
    is set.

    ``minimums`` overrides the lower bound per column, with None meaning unbounded.
    ``groups`` overrides the default single grouping over all categorical columns.
    """

    id: str
    target: str
    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    baseline_key: str | None
    order: str = "row_ord"
    lowest_number: float = 0
    lowest_target: float = 1
    fractional: bool = False
    minimums: Mapping[str, float | None] = field(default_factory=dict, hash=False)
    groups: tuple[Grouping, ...] | None = None
    folds: int = 5

    @classmethod
    def of_columns(
        cls, schema: StructType, id_column: str, target: str, **settings
    ) -> Layout:
        """Infer a layout, treating the other ``schema`` columns as numeric or categorical features.

        Only ``POSTINGS`` columns have a default minimum; use ``settings`` to set one for others.
        """
        if missing_cols := {id_column, target} - set(schema.names):
            raise ValueError(
                f"The input lacks the columns {sorted(missing_cols)}; it has {schema.names}"
            )
        feature_fields = [
            f for f in schema if f.name not in (cls.order, id_column, target)
        ]
        numeric_cols = tuple(
            f.name for f in feature_fields if isinstance(f.dataType, NumericType)
        )
        categorical_cols = tuple(
            f.name for f in feature_fields if f.name not in numeric_cols
        )
        custom_cols = {*numeric_cols, target} - {*POSTINGS.numbers, POSTINGS.target}
        minimums = dict.fromkeys(custom_cols) | dict(settings.pop("minimums", {}))
        all_integral = all(
            isinstance(schema[c].dataType, IntegralType)
            for c in (*numeric_cols, target)
        )
        inferred = {
            "baseline_key": categorical_cols[-1] if categorical_cols else None,
            "fractional": not all_integral,
        }
        return cls(
            id_column,
            target,
            categorical_cols,
            numeric_cols,
            minimums=minimums,
            **inferred | settings,
        )

    def __post_init__(self) -> None:
        columns = [self.order, self.id, *self.features, self.target]
        if len(set(columns)) < len(columns):
            raise ValueError(
                f"A column can have only one role, but the roles name {columns}"
            )
        if self.baseline_key not in (self.categories or [None]):
            raise ValueError(
                f"The baseline key {self.baseline_key} is none of {self.categories}"
            )
        group_keys = {key for grouping in self.groupings for key in grouping.keys}
        if invalid_cols := (group_keys - {*self.features}) | (
            {*self.minimums} - {*self.numbers, self.target}
        ):
            raise ValueError(
                f"Groups or minimums name the unfit columns {sorted(invalid_cols)}"
            )
        if self.folds < 2:
            raise ValueError("Cross-validation needs two folds or more")

    @property
    def features(self) -> tuple[str, ...]:
        return self.categories + self.numbers

    @property
    def groupings(self) -> tuple[Grouping, ...]:
        if self.groups is None and self.categories:
            return (Grouping("group", self.categories),)
        return self.groups or ()

    @property
    def feature_rules(self) -> tuple[Minimum, ...]:
        """One rule per numeric feature, named by the column's first word if all are unique."""
        prefixes = [column.split("_")[0] for column in self.numbers]
        rule_names = prefixes if len(set(prefixes)) == len(prefixes) else self.numbers
        pairs = zip(rule_names, self.numbers, strict=True)
        return tuple(
            Minimum(name, column, self.minimums.get(column, self.lowest_number))
            for name, column in pairs
        )

    @property
    def target_rule(self) -> Minimum:
        return Minimum(
            self.target, self.target, self.minimums.get(self.target, self.lowest_target)
        )

    @property
    def positive_target_rule(self) -> Minimum:
        return Minimum(self.target, self.target, 0, strict=True)

    @property
    def training_rules(self) -> tuple[Minimum, ...]:
        return (*self.feature_rules, self.target_rule)

    @property
    def feature_schema(self) -> StructType:
        """Schema of a feature table, excluding the order column."""
        return self._schema((self.id, *self.categories), self.numbers)

    @property
    def label_schema(self) -> StructType:
        """Schema of a label table, excluding the order column."""
        return self._schema((self.id,), (self.target,))

    def _schema(
        self, string_cols: tuple[str, ...], numeric_cols: tuple[str, ...]
    ) -> StructType:
        numeric_type = DoubleType() if self.fractional else LongType()
        return StructType(
            [StructField(name, StringType()) for name in string_cols]
            + [StructField(name, numeric_type) for name in numeric_cols]
        )


POSTINGS = Layout(
    id="job_id",
    target="salary",
    categories=("company_id", "job_type", "degree", "major", "industry"),
    numbers=("years_experience", "miles_from_metropolis"),
    baseline_key="industry",
)


def column_name(header: str) -> str:
    """Convert a CSV header to a snake_case column name, e.g. ``jobId`` to ``job_id``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", header).lower()


def to_header_name(column: str) -> str:
    """Convert a column name to a camelCase CSV header, e.g. ``job_id`` to ``jobId``."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)
