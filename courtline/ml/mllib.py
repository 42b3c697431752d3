"""Tree ensembles stored in MLlib format, accessed directly through their JVM objects.

PySpark's own model classes mirror every parameter of every tree in Python, with dozens of JVM
calls each. For the ensembles in a bundle, that overhead exceeds the scoring time.
The JVM handles are not public API, which is why the package pins PySpark's minor version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

JVM_PACKAGES = {
    "GBTClassificationModel": "org.apache.spark.ml.classification",
    "RandomForestClassificationModel": "org.apache.spark.ml.classification",
    "GBTRegressionModel": "org.apache.spark.ml.regression",
}


class Ensemble:
    """Wraps a JVM random forest or GBT model, using its estimator's input and output columns."""

    def __init__(self, jvm_model):
        self._model = jvm_model

    @classmethod
    def load(cls, spark: SparkSession, class_name: str, path: str) -> Ensemble:
        return cls(
            getattr(spark._jvm, f"{JVM_PACKAGES[class_name]}.{class_name}").load(path)
        )

    def save(self, path: str) -> None:
        self._model.save(path)

    @property
    def kind(self) -> str:
        return self._model.getClass().getSimpleName()

    @property
    def input_count(self) -> int:
        return self._model.numFeatures()

    @property
    def tree_count(self) -> int:
        return self._model.getNumTrees()

    def importances(self) -> list[float]:
        return list(self._model.featureImportances().toArray())

    def transform(self, df: DataFrame) -> DataFrame:
        return DataFrame(self._model.transform(df._jdf), df.sparkSession)
