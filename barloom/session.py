"""SparkSession factory with defaults tuned for barloom jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "barloom",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Window stages use far more CPU per shuffled byte than a typical query.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The feature table alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Only CSV headers need case conversion, so avoid the cost of loading ICU case mappings.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Listing a few years of monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let Python workers reuse NumPy's temporary memory instead of releasing it to the OS.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 * 2**20),
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on these settings; any session works."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(overrides or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
