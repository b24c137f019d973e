"""Run long jobs as materialized steps whose results survive executor loss."""

from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import to_java_array

from tabflow.execution import session_settings
from tabflow.sources.scratch import stored

_AUTO_BROADCAST_CONF = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_DIAGNOSTIC_COMMAND_MBEAN = "com.sun.management:type=DiagnosticCommand"
_TRIM_COMMAND = "systemTrimNativeHeap"


def step_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for steps that process full texts. They affect plans, not results.

    Shuffle files are cleaned up after each step, so a job only needs enough disk for its largest
    step. Skew join optimization is forced even if it adds a shuffle. Arrow batches sent to Python
    are kept small. Broadcast joins use runtime statistics only, since text compresses too well for
    estimates based on file size to be reliable.
    """
    static_threshold = spark.conf.get(_AUTO_BROADCAST_CONF)
    adaptive_threshold = spark.conf.get(_ADAPTIVE_BROADCAST_CONF, static_threshold)
    return {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
        "spark.sql.parquet.compression.codec": "zstd",
        _AUTO_BROADCAST_CONF: "-1",
        _ADAPTIVE_BROADCAST_CONF: adaptive_threshold,
    }


def materialize(rows: DataFrame, outlive_scope: bool = False) -> DataFrame:
    """Write ``rows`` via ``stored`` under ``step_settings``, then trim the driver's native heap."""
    with session_settings(rows.sparkSession, step_settings(rows.sparkSession)):
        result = stored(rows, outlive_scope)
    _trim_native_heap(rows.sparkSession)
    return result


def _trim_native_heap(spark: SparkSession) -> None:
    """Run the equivalent of ``jcmd System.trim_native_heap`` on the driver JVM, if supported.

    The C allocator retains memory freed by each JVM thread. Over many steps this adds up to
    hundreds of megabytes of off-heap memory, which counts against the container's memory limit.
    """
    jvm = spark._jvm
    gateway = spark.sparkContext._gateway
    with suppress(Py4JError):
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        # Py4J cannot access the implementation class, so look up the method on the interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        arguments = [
            jvm.javax.management.ObjectName(_DIAGNOSTIC_COMMAND_MBEAN),
            _TRIM_COMMAND,
            None,
            None,
        ]
        invoke.invoke(
            mbean_server, to_java_array(gateway, jvm.java.lang.Object, arguments)
        )
