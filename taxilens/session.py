"""Spark session settings and the shared work folder.

``build_session`` is a convenience for command-line runs and tests; library
functions accept any session the caller built. ``work_dir`` locates the
shared folder used for checkpoints, stream progress and report output: the
cluster's ``spark.checkpoint.dir`` when set. Only a local-mode session without
that setting gets a private temporary folder; on a cluster the setting is
required, because executors cannot see a machine-local folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Larger scan splits mean fewer tasks over very large inputs; adaptive
    # execution then sizes shuffle partitions from the data (128 MB each).
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of iterative jobs once their data is unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "taxilens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, stream progress and intermediate tables.

    This is the folder named by ``spark.checkpoint.dir``, or the one given to
    ``SparkContext.setCheckpointDir``. It is the configured folder itself, not
    the new subfolder that Spark makes in it for each application, so a process
    started later with the same setting finds what an earlier one left. If
    neither is set, a local-mode session gets a fresh temporary folder; any
    other session raises, since these files must live on storage every executor
    shares. After the call, ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or (current and current.rsplit("/", 1)[0])
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="taxilens-ckpt-")
    if not current:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, in the file system that its setting names."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "taxilens-work", *parts])
