"""Create a Spark session with defaults tuned for the jobs."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

METHOD_LIMIT_CONF_KEY = "spark.sql.codegen.hugeMethodLimit"
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Whole-stage codegen would fuse a 60-feature projection into a method too large to JIT-compile.
    METHOD_LIMIT_CONF_KEY: "8000",
    # Training runs and micro-batches reuse more stages than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and a class loader per session slows every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column slows down building wide feature plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JVM case mappings are sufficient for names and avoid loading ICU's on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_compiling: Counter[SparkSession] = Counter()
_compiling_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Job results do not depend on the default settings."""
    builder = SparkSession.builder.appName("courtline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def compiled_stages(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen for stages too large to JIT-compile as one method.

    A limit already set on the session takes precedence. Otherwise the override is reference-counted
    across threads and unset when the last block exits.
    """
    with _compiling_lock:
        uses_override = (
            spark in _compiling or spark.conf.get(METHOD_LIMIT_CONF_KEY, None) is None
        )
        if uses_override:
            spark.conf.set(
                METHOD_LIMIT_CONF_KEY, DEFAULT_SETTINGS[METHOD_LIMIT_CONF_KEY]
            )
            _compiling[spark] += 1
    try:
        yield
    finally:
        if uses_override:
            with _compiling_lock:
                _compiling[spark] -= 1
                if not _compiling[spark]:
                    del _compiling[spark]
                    spark.conf.unset(METHOD_LIMIT_CONF_KEY)
