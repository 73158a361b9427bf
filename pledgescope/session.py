"""Session helpers: a tuned SparkSession and the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in the package: adaptive execution for
# runtime re-planning and skew splitting, UTC session time, Arrow batches for
# the few pandas helpers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Python call-site capture on every Column call makes plan construction
    # several times slower; errors still name the failing expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "pledgescope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the package's recommended settings.

    On a cluster leave ``master`` unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Every table a job writes without an explicit path, and every lineage cut,
    goes below this folder so that it survives the loss of any executor.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or pass explicit output paths)")
    return path.rstrip("/")


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Path for a table named ``name``: under ``out_dir`` or a fresh folder."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return f"{shared_dir(spark)}/pledgescope/{name}-{uuid.uuid4().hex[:12]}"
