"""SparkSession setup for the CLI. The jobs themselves can run on any session."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str, conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via spark-submit or ``conf``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_DEFAULT_SPARK_CONF | (conf or {})
    )
    return builder.getOrCreate()
