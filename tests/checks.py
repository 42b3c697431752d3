"""Result comparison helpers and single-node reference implementations of the Spark statistics."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from courtline.definitions import load_definition
from courtline.sources.inputs import SCHEMAS
from courtline.stats import FORM_KINDS
from tests.tables import read_input_tables


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the tables in ``data_dir``."""
    tables = read_input_tables(data_dir)
    with duckdb.connect(config={"threads": 2, "temp_directory": ""}) as connection:
        for table in SCHEMAS:
            connection.from_arrow(tables[table]).create(table)
        return connection.sql(load_definition(name)).to_arrow_table()


def run_reference_sql_as_pandas(
    name: str, data_dir: str, sort_by: Iterable[str] = ()
) -> pd.DataFrame:
    """Return the sorted reference result in pandas, expanding each form array into three columns."""
    pdf = (
        run_reference_sql(name, data_dir)
        .to_pandas()
        .sort_values(list(sort_by), ignore_index=True)
    )
    features = {
        column.replace("form", kind): pdf[column].str[index].astype(float)
        for column in pdf.columns
        if "_form" in column
        for index, kind in enumerate(FORM_KINDS)
    }
    return pd.concat([pdf, pd.DataFrame(features)], axis=1)


def to_sorted_pandas(df: DataFrame, sort_by: Iterable[str]) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_by), ignore_index=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match within float tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 2e-9, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def started(
    run: Callable[[str], object], names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Run jobs concurrently in a thread pool, since each is mostly idle on small tables."""
    with ThreadPoolExecutor(4) as pool:
        try:
            yield {name: pool.submit(run, name) for name in names}
        finally:
            pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily set session configs. They are unset on exit, not restored to earlier values."""
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def run_with_job_count(
    spark: SparkSession, run: Callable[[], object]
) -> tuple[object, int]:
    """Call ``run`` and return its result and the number of Spark jobs it triggered."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = run()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group))


def ridge(x: pd.DataFrame, y: pd.Series, penalty: float) -> tuple[np.ndarray, float]:
    """Return ridge regression coefficients and intercept, using an SVD of the centred features."""
    u, singular_values, vt = np.linalg.svd(
        (x - x.mean()).to_numpy(float), full_matrices=False
    )
    nonzero = singular_values > 1e-7 * singular_values.max()
    shrinkage = np.divide(
        singular_values,
        singular_values**2 + penalty,
        out=np.zeros_like(singular_values),
        where=nonzero,
    )
    weights = vt.T @ (shrinkage * (u.T @ (y - y.mean())))
    return weights, y.mean() - x.mean() @ weights


def ridge_predictions(
    train: pd.DataFrame,
    test: pd.DataFrame,
    features: list[str],
    target: str,
    penalty: float = 1.0,
) -> np.ndarray:
    weights, intercept = ridge(train[features], train[target], penalty)
    return test[features].fillna(0).to_numpy(float) @ weights + intercept


def r_squared(actual: pd.Series, predicted: np.ndarray) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def logistic(x, y, penalty: float) -> Callable[[object], np.ndarray]:
    """Fit a logistic regression by damped IRLS and return a function that predicts log-odds."""

    def add_intercept(features) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), np.asarray(features, float)])

    design_matrix, weights = add_intercept(x), np.zeros(add_intercept(x).shape[1])
    penalties = np.diag([0.0] + [penalty] * (len(weights) - 1))
    for _ in range(60):
        probs = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None])
            + penalties
        )
        gradient = (
            design_matrix.T @ (probs - np.asarray(y, float)) + penalties @ weights
        )
        weights -= np.linalg.solve(hessian, gradient) / 2
    return lambda features: add_intercept(features) @ weights


def smooth_labels(outcomes: pd.Series) -> np.ndarray:
    n_overs = (outcomes == 1).sum()
    n_unders = (outcomes == 0).sum()
    return np.where(outcomes == 1, (n_overs + 1) / (n_overs + 2), 1 / (n_unders + 2))


def calibrated_probabilities(
    train: pd.DataFrame, test: pd.DataFrame, features: list[str]
) -> np.ndarray:
    """Average five logistic models, each calibrated on a held-out stratified fold of ``train``."""
    folds_by_class = [
        np.array_split(train.index[train.outcome == outcome], 5) for outcome in (0, 1)
    ]
    fold_probs = []
    for under_indices, over_indices in zip(*folds_by_class):
        held_out = train.loc[[*under_indices, *over_indices]]
        fold_train = train.drop(held_out.index)
        model = logistic(fold_train[features], fold_train.outcome, 1.0)
        calibrator = logistic(
            model(held_out[features]), smooth_labels(held_out.outcome), 0.0
        )
        fold_probs.append(sigmoid(calibrator(model(test[features]))))
    return np.mean(fold_probs, axis=0)


def roc_auc(outcomes: pd.Series, probs: pd.Series) -> float:
    n_overs = (outcomes == 1).sum()
    n_unders = (outcomes == 0).sum()
    return (probs.rank()[outcomes == 1].sum() - n_overs * (n_overs + 1) / 2) / (
        n_overs * n_unders
    )
