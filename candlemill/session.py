"""Spark session helpers with defaults tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A load generates more classes than the default codegen cache holds, so each run or micro-batch
    # would have to recompile and warm up all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. ``conf_overrides`` take precedence over `DEFAULT_SPARK_CONF`."""
    conf = SparkConf().setAll(
        list({**DEFAULT_SPARK_CONF, **(conf_overrides or {})}.items())
    )
    return SparkSession.builder.appName("candlemill").config(conf=conf).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
