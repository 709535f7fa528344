"""Session settings and the shared work folder.

Jobs that keep state (incremental tables, stream checkpoints, cut lineage)
write under the folder the cluster names in ``spark.checkpoint.dir``. It
must be shared storage visible to every executor; only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution coalesces
# small shuffle partitions and splits skewed ones (a hot listing or a
# frequent guest can hold a large share of reviews).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Streaming dedup keeps every review id seen; RocksDB keeps that state on
    # local disk with bounded memory instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "staylens") -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` and makes it the folder of
    ``DataFrame.checkpoint`` too. A local-mode session without it gets a
    new temporary folder, which its Spark context then keeps; on a cluster a
    missing setting is an error, since executors need shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    root = tempfile.mkdtemp(prefix="staylens-checkpoints-")
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
