"""Save and load a trained classifier as a single JSON file, so it can be reused across tables without retraining."""

import json
from dataclasses import fields
from typing import get_args

import numpy as np
from pyspark.sql import SparkSession

from clickloom.llm.language_id import LanguageModel
from clickloom.llm.quality import QualityModel
from clickloom.llm.toxicity import ToxicityModel
from clickloom.sources.storage import StoragePath

Classifier = LanguageModel | QualityModel | ToxicityModel
CLASSIFIER_TYPES = {cls.__name__: cls for cls in get_args(Classifier)}


def save_classifier(spark: SparkSession, model: Classifier, path: str) -> None:
    """Write the model to any file system Spark supports. Raises ``FileExistsError`` if the path already exists."""
    file = StoragePath(spark, path)
    if file.exists():
        raise FileExistsError(path)
    parameters = {field.name: getattr(model, field.name) for field in fields(model)}
    file.write_text(
        json.dumps(
            {"kind": type(model).__name__, "parameters": parameters},
            default=_from_array,
        )
    )


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a saved model, which scores identically to the original. No code from the file is executed."""
    payload = json.loads(StoragePath(spark, path).read_text(), object_hook=_to_array)
    if payload.get("kind") not in CLASSIFIER_TYPES:
        raise ValueError(f"{path} holds no classifier")
    return CLASSIFIER_TYPES[payload["kind"]](**payload["parameters"])


def _from_array(array: np.ndarray) -> dict:
    return {
        "dtype": array.dtype.name,
        "shape": array.shape,
        "values": array.ravel().tolist(),
    }


def _to_array(entry: dict) -> dict | np.ndarray:
    return (
        np.array(entry["values"], entry["dtype"]).reshape(entry["shape"])
        if "dtype" in entry
        else entry
    )
