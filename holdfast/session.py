"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # The feature table alone generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JIT skips larger methods, so very wide stages run faster without whole-stage codegen.
    _HUGE_METHOD_LIMIT_KEY: "8000",
    # Recording the call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep per-user state, which would otherwise have to fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("holdfast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def set_default_codegen_limit(spark: SparkSession) -> None:
    """Set the recommended codegen method size limit unless the session already has one.

    By default, whole-stage codegen over all the features produces a method too large for the JVM
    to JIT-compile, so every row would go through the bytecode interpreter.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, SESSION_DEFAULTS[_HUGE_METHOD_LIMIT_KEY])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], parallelism: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group and scheduler pool. If one fails, pending actions
    are cancelled and the error is raised once the running ones have finished.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
