"""Spark session setup, tuned defaults and configuration helpers for the jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_TASK_SETTING = "spark.tenderloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile longer methods, which whole-stage codegen produces for wide release projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each package is aggregated into one array; this limits how many a task holds in memory at once.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for each of a release's many expressions dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_completed_setups: WeakKeyDictionary[SparkSession, set[Callable]] = WeakKeyDictionary()
_setup_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tenderloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_once_per_session(
    spark: SparkSession, setup: Callable[[SparkSession], None]
) -> None:
    """Run ``setup`` unless it has already run for this session. Other threads block until it completes."""
    with _setup_lock:
        if setup not in _completed_setups.setdefault(spark, set()):
            setup(spark)
            _completed_setups[spark].add(setup)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def observe_totals(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Attach integer aggregate ``metrics`` to ``df``, so they are computed without an extra Spark job.

    Returns the observed DataFrame and a function that fetches the metrics after it has been written.
    Do not shuffle it again before writing: retried tasks can be double-counted outside a job's final stage.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return observed_df, lambda: {
        name: observation.get.get(name) or 0 for name in metrics
    }


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to ``items`` in a thread pool, so independent Spark jobs need not wait on each other's stragglers.

    If one call fails, the others still run to completion before the error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
