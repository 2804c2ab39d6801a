"""SparkSession setup and the resource settings that operators use to size their work."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

TRIM_INTERVAL_SECONDS = 2

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each application has one session, so per-session class loaders only slow code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("rarefold")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the local file system."""
    return spark.sparkContext.master.startswith("local")


def task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, based on the default parallelism."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, with at least one partition per task slot."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), task_slots(spark))


def max_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM, where MLlib builds its models."""
    return spark.sparkContext._jvm.Runtime.getRuntime().maxMemory()


def trim_native_memory(spark: SparkSession) -> bool:
    """Ask the driver JVM to release freed native memory to the OS, and return whether it succeeded.

    The C allocator retains freed memory per thread, totalling hundreds of megabytes in long jobs.
    """
    jvm = spark.sparkContext._jvm
    gateway = spark.sparkContext._gateway
    # The MBean server's implementation class is inaccessible, so invoke it through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    args = gateway.new_array(jvm.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    try:
        invoke_method.invoke(mbean_server, args)
    except Py4JJavaError:
        return False
    return True


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[str, Callable[[], Result]],
    at_once: int | None = None,
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so short stages do not leave the cluster idle.

    While they run, the driver's freed native memory is periodically released to the OS.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        while wait(futures.values(), TRIM_INTERVAL_SECONDS).not_done:
            trim_native_memory(spark)
        return {name: future.result() for name, future in futures.items()}
