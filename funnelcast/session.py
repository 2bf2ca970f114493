"""Builds a Spark session tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

JVM_OPTIONS = "spark.driver.extraJavaOptions"

TUNING = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, and whole-stage codegen for 80 columns exceeds it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, stages are short and run in a single JVM. On a cluster, JVM options are left to the administrator.
SINGLE_MACHINE_TUNING = {
    "spark.driver.memory": "6g",
    JVM_OPTIONS: "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    # ICU case mappings take several seconds to initialize, and the JVM's mappings give the same results on CRM values.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("funnelcast").config(map=TUNING)
    if master:
        builder = builder.master(master).config(
            map=SINGLE_MACHINE_TUNING if master.startswith("local") else {}
        )
    return builder.config(map=dict(overrides or {})).getOrCreate()
