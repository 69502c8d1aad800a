"""Save and load fitted stages through the ``pyspark.ml`` API, standalone or within a pipeline.

Each stage is a dataclass whose fields hold all of its state. DataFrames are stored as Parquet,
NumPy arrays in a single ``.npz`` file and everything else as JSON. Nothing is pickled.
"""

from __future__ import annotations

import importlib
import io
from dataclasses import dataclass, fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashlens import storage

_METADATA_FILE = "metadata/part-00000"
_STATE_FILE = "state.json"
_ARRAYS_FILE = "arrays.npz"


@dataclass(eq=False, repr=False)
class PersistableModel(Model, MLWritable, MLReadable):
    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


def save_model(model: Model, path: str) -> None:
    """Save a fitted model, replacing all existing contents of ``path``."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model of any class from this package or ``pyspark.ml``."""
    if storage.exists(spark, f"{path}/{_STATE_FILE}"):
        return _ModelReader().session(spark).load(path)
    if not storage.exists(spark, f"{path}/metadata"):
        raise FileNotFoundError(f"No complete model in {path}")
    return DefaultParamsReader.loadParamsInstance(path, spark)


class _ModelWriter(MLWriter):
    def __init__(self, model: PersistableModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark, arrays = self.sparkSession, {}

        def serialize(value: Any, name: str) -> dict[str, Any]:
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{name}")
                return {"table": name, "schema": value.schema.jsonValue()}
            if isinstance(value, np.ndarray):
                arrays[name] = value
                return {"array": name}
            if is_dataclass(value):
                field_values = {
                    field.name: getattr(value, field.name) for field in fields(value)
                }
                return {
                    "class": _get_qualified_class_name(value),
                    **serialize(field_values, name),
                }
            if isinstance(value, dict):
                return {
                    "items": [
                        [key, serialize(item, f"{name}.{key}")]
                        for key, item in value.items()
                    ]
                }
            if isinstance(value, tuple):
                return {
                    "tuple": [
                        serialize(item, f"{name}.{i}") for i, item in enumerate(value)
                    ]
                }
            return {"value": value}

        state = serialize(self.model, "data")
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        storage.write_bytes(spark, f"{path}/{_ARRAYS_FILE}", buffer.getvalue())
        storage.write_json(spark, f"{path}/{_STATE_FILE}", state, indent=None)
        metadata = {
            "class": _get_qualified_class_name(self.model),
            "uid": self.model.uid,
            "paramMap": {},
        }
        storage.write_json(spark, f"{path}/{_METADATA_FILE}", metadata, indent=None)


class _ModelReader(MLReader):
    def load(self, path: str) -> PersistableModel:
        spark = self.sparkSession
        arrays = np.load(
            io.BytesIO(storage.read_bytes(spark, f"{path}/{_ARRAYS_FILE}"))
        )

        def deserialize(state: dict[str, Any]) -> Any:
            if "table" in state:
                schema = StructType.fromJson(state["schema"])
                return spark.read.schema(schema).parquet(f"{path}/{state['table']}")
            if "array" in state:
                return arrays[state["array"]]
            if "items" in state:
                items = {key: deserialize(item) for key, item in state["items"]}
                return (
                    _resolve_allowed_class(state["class"])(**items)
                    if "class" in state
                    else items
                )
            if "tuple" in state:
                return tuple(map(deserialize, state["tuple"]))
            return state["value"]

        return deserialize(storage.read_json(spark, f"{path}/{_STATE_FILE}"))


def _get_qualified_class_name(value: Any) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _resolve_allowed_class(qualified_name: str) -> type:
    """Resolve a dataclass from this package. Saved files must not load arbitrary classes."""
    module_name, _, class_name = qualified_name.rpartition(".")
    if module_name.startswith(f"{__package__}."):
        cls = getattr(importlib.import_module(module_name), class_name, None)
        if is_dataclass(cls):
            return cls
    raise ValueError(f"A stored model names an unknown class: {qualified_name}")
