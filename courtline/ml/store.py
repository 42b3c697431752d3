"""Model persistence on shared storage: a JSON manifest plus a directory per MLlib ensemble."""

from collections.abc import Mapping
from dataclasses import fields, is_dataclass
from typing import Any

from pyspark.sql import SparkSession

from courtline.ml import models
from courtline.ml.bundle import Bundle, Strategy
from courtline.ml.learners import BoostedRegressor
from courtline.ml.mllib import Ensemble
from courtline.ml.search import Trial
from courtline.ml.trees import Trees
from courtline.runtime.threads import map_concurrently
from courtline.sources.versions import Versions

SERIALIZABLE_TYPES = {
    cls.__name__: cls
    for cls in (
        Bundle,
        Strategy,
        Trial,
        BoostedRegressor,
        Trees,
        models.NoModel,
        models.LinearModel,
        models.LogisticModel,
        models.TreeModel,
        models.TreeClassifier,
        models.StackedModel,
        models.CalibratedModel,
    )
}


def has_model(spark: SparkSession, path: str) -> bool:
    return Versions(spark, path).latest() is not None


def save_model(
    spark: SparkSession, path: str, model: models.Model | Bundle | Trial, **details: Any
) -> None:
    """Save a new version of a model, bundle or trial, along with metadata such as its metrics."""
    store = Versions(spark, path)
    version = store.next_number()
    ensembles: list[Ensemble] = []
    serialized = _serialize(model, ensembles)
    map_concurrently(
        spark,
        lambda index: ensembles[index].save(f"{store.path(version)}/trees-{index}"),
        range(len(ensembles)),
    )
    ensemble_types = [ensemble.kind for ensemble in ensembles]
    store.publish(
        version, {"model": serialized, "ensembles": ensemble_types, "details": details}
    )


def load_model(spark: SparkSession, path: str) -> models.Model | Bundle | Trial:
    """Load the latest version of a model, bundle or trial."""
    version_dir, manifest = _newest(spark, path)
    ensemble_types = manifest["ensembles"]
    ensembles = map_concurrently(
        spark,
        lambda index: Ensemble.load(
            spark, ensemble_types[index], f"{version_dir}/trees-{index}"
        ),
        range(len(ensemble_types)),
    )
    return _deserialize(manifest["model"], ensembles)


def load_model_metadata(spark: SparkSession, path: str) -> dict:
    """Load the metadata saved with the latest version."""
    return _newest(spark, path)[1]["details"]


def _newest(spark: SparkSession, path: str) -> tuple[str, dict]:
    store = Versions(spark, path)
    latest = store.latest()
    if latest is None:
        raise FileNotFoundError(f"there is no model at {path}")
    version, manifest = latest
    return store.path(version), manifest


def _serialize(value: Any, ensembles: list[Ensemble]) -> Any:
    """Convert ``value`` to JSON-compatible data.

    MLlib ensembles are appended to ``ensembles`` and referenced by index.
    """
    if isinstance(value, Ensemble):
        ensembles.append(value)
        return {"@ensemble": len(ensembles) - 1}
    if is_dataclass(value):
        attrs = {field.name: getattr(value, field.name) for field in fields(value)}
        return {"@kind": type(value).__name__, **_serialize(attrs, ensembles)}
    if isinstance(value, Mapping):
        return {name: _serialize(item, ensembles) for name, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_serialize(item, ensembles) for item in value]
    return value


def _deserialize(data: Any, ensembles: list[Ensemble]) -> Any:
    if isinstance(data, list):
        return tuple(_deserialize(item, ensembles) for item in data)
    if not isinstance(data, dict):
        return data
    if "@ensemble" in data:
        return ensembles[data["@ensemble"]]
    attrs = {
        name: _deserialize(item, ensembles)
        for name, item in data.items()
        if name != "@kind"
    }
    return SERIALIZABLE_TYPES[data["@kind"]](**attrs) if "@kind" in data else attrs
