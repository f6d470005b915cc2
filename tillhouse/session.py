"""SparkSession factory with defaults tuned for these jobs, which also run in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Mitigating skew from a hot product or store key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session: in local mode if `local_cores` is set, else on the submitted master."""
    conf = dict(SETTINGS)
    if local_cores is not None:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Local files are cheap to open, so even a table of a few megabytes can use all cores.
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        }
    conf |= settings or {}
    return SparkSession.builder.appName("tillhouse").config(map=conf).getOrCreate()
