"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site costs several JVM round trips per Column call.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_MODE_CONF = {
    # Local files are cheap to open, so allow finer splits of small inputs and more tiny files per partition.
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming micro-batches reuse more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit.

    These options don't affect job results, so the library works with any session.
    """
    builder = SparkSession.builder.appName("tempolake").config(map=_COMMON_CONF)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_MODE_CONF if master.startswith("local") else {}
        )
    return builder.config(map=dict(conf or {})).getOrCreate()
