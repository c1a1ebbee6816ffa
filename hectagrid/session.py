"""SparkSession setup and default configuration for this library."""

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterations repeat plans that together overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Records without a location all map to one cell. Splitting that skewed key is worth an extra shuffle.
SKEW_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SQL_DEFAULTS = SKEW_DEFAULTS | {
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join to avoid sorting when the build side's partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep hash aggregation for small per-cell sets and maps instead of falling back to a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session. ``settings`` take top precedence; cluster config overrides the SQL defaults."""
    config = STARTUP_SETTINGS | (settings or {})
    builder = SparkSession.builder.appName("hectagrid").config(map=config)
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Apply each default SQL setting that is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
