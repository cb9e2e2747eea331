"""Base classes for ``pyspark.ml`` stages implemented as dataclasses.

They compose in a ``Pipeline`` with MLlib's own stages, and a fitted ``PipelineModel`` saves and
loads as usual.
"""

from __future__ import annotations

import json
from dataclasses import fields
from pkgutil import resolve_name
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from wagecraft.runtime import LARGE_ROW_PARQUET_OPTIONS
from wagecraft.sources import files

# MLlib reads the class name of a saved stage from this file.
_METADATA_FILE = "metadata/part-00000"


class DataclassEstimator(Estimator):
    """An estimator configured through its dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


class DataclassPersistable(Params, MLWritable, MLReadable):
    """Persists dataclass fields that hold DataFrames, nested persistables or JSON values."""

    def __post_init__(self) -> None:
        super().__init__()

    def stored_fields(self) -> dict[str, Any]:
        """Return the field values to persist, keyed by name."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @classmethod
    def from_stored_fields(cls, field_values: dict[str, Any]) -> DataclassPersistable:
        """Reconstruct an instance from the output of ``stored_fields``."""
        return cls(**field_values)

    def write(self) -> MLWriter:
        return _DataclassWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _DataclassReader(cls)


class DataclassModel(DataclassPersistable, Model):
    """A model that stores its state in dataclass fields."""


def _get_qualified_class_name(value: object) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


class _DataclassWriter(MLWriter):
    def __init__(self, instance: DataclassPersistable) -> None:
        super().__init__()
        self.saved = instance

    def saveImpl(self, path: str) -> None:
        metadata = {
            "class": _get_qualified_class_name(self.saved),
            "values": {},
            "tables": [],
            "parts": {},
        }
        for name, value in self.saved.stored_fields().items():
            if isinstance(value, DataFrame):
                value.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
                    f"{path}/{name}"
                )
                metadata["tables"].append(name)
            elif (
                isinstance(value, list)
                and value
                and isinstance(value[0], DataclassPersistable)
            ):
                for index, component in enumerate(value):
                    component.save(f"{path}/{name}/{index}")
                metadata["parts"][name] = list(map(_get_qualified_class_name, value))
            elif isinstance(value, DataclassPersistable):
                value.save(f"{path}/{name}")
                metadata["parts"][name] = _get_qualified_class_name(value)
            else:
                metadata["values"][name] = value
        metadata_bytes = json.dumps(metadata).encode()
        if not files.publish(
            self.sparkSession, f"{path}/{_METADATA_FILE}", metadata_bytes
        ):
            raise FileExistsError(f"{path} already holds a model")


class _DataclassReader(MLReader):
    def __init__(self, instance_type: type[DataclassPersistable]) -> None:
        super().__init__()
        self.saved_type = instance_type

    def load(self, path: str) -> DataclassPersistable:
        spark = self.sparkSession
        metadata = json.loads(files.read(spark, f"{path}/{_METADATA_FILE}"))
        field_values = dict(metadata["values"])
        for name in metadata["tables"]:
            field_values[name] = spark.read.parquet(f"{path}/{name}")
        for name, class_name in metadata["parts"].items():
            field_values[name] = _load_component(class_name, f"{path}/{name}")
        return self.saved_type.from_stored_fields(field_values)


def _load_component(
    class_name: str | list[str], path: str
) -> DataclassPersistable | list[DataclassPersistable]:
    if isinstance(class_name, list):
        return [
            _load_component(name, f"{path}/{index}")
            for index, name in enumerate(class_name)
        ]
    return resolve_name(class_name).load(path)
