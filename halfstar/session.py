"""SparkSession setup and helpers for running independent actions concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MIN_CLUSTER_PARTITIONS = 200

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. ``master`` defaults to ``spark-submit``'s."""
    builder = SparkSession.builder.appName("halfstar").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or a default based on the number of cores."""
    cores = spark.sparkContext.defaultParallelism
    default_partitions = (
        cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    )
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or default_partitions
    )


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, reference-counted across threads."""
    with _defaults_lock:
        managed_keys = [
            k
            for k in settings
            if _default_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in managed_keys:
            _default_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
