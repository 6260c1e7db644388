"""Session helpers: the shared checkpoint folder and per-run workspaces."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and run workspaces live there, never on a machine-local
    temporary folder.  The SparkContext is pointed at it when it is not yet.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if not root and not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a shared folder")
        # A single-process session has no cluster to share with; its own
        # temporary folder is the shared folder.
        root = tempfile.mkdtemp(prefix="dimforge-")
    if current is None:
        sc.setCheckpointDir(root)
    return (root or current).rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/dimforge/{label}-{uuid.uuid4().hex[:12]}"


# Bytes of shuffle data each task should handle; large enough to amortise
# task start-up, small enough to stay in executor memory without spilling.
TARGET_SHUFFLE_BYTES = 200 * 1024 * 1024


def recommended_settings(input_bytes: int, total_cores: int, shuffle_fraction: float = 0.5) -> dict[str, str]:
    """Session settings sized for a run that reads ``input_bytes`` on ``total_cores``.

    Shuffle partitions are sized so that each holds about 200 MB of the
    shuffled data (``shuffle_fraction`` of the input), never fewer than two
    per core; adaptive execution then coalesces small partitions and splits
    skewed ones at run time.
    """
    shuffled = max(1, int(input_bytes * shuffle_fraction))
    partitions = max(2 * total_cores, -(-shuffled // TARGET_SHUFFLE_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024 if input_bytes > 10 * 1024**4 else 128 * 1024 * 1024),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
        "spark.sql.sources.bucketing.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
