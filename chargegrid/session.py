"""Spark session settings and the shared working folder.

The library never builds its own session in a job: callers pass one in.
``local_session`` exists for tests, benchmarks and notebooks on one machine,
and ``RECOMMENDED_CONF`` lists the settings the jobs are tuned for on a cluster.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume: adaptive execution re-plans joins and shuffle sizes
# at run time, splits skewed join partitions (one station holds ~10% of all
# sessions) and keeps broadcast decisions behind measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "chargegrid") -> SparkSession:
    """A single-machine session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.python.worker.reuse", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_ROOT_KEY = "spark.chargegrid.root"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only
    a local-mode session without the setting gets a fresh private folder, which
    is recorded under the library's own session key so later calls reuse it
    (Spark does not let a running session change ``spark.checkpoint.dir``).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(_ROOT_KEY, None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        root = tempfile.mkdtemp(prefix="chargegrid-")
        spark.conf.set(_ROOT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return os.path.join(shared_root(spark), job, uuid.uuid4().hex[:12])


_SHIPPED_KEY = "spark.chargegrid.pyfile"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per session.

    Grouped pandas functions are pickled by reference, so every executor's
    Python worker must be able to import ``chargegrid``. The package is zipped
    beside the driver and handed to ``addPyFile``, which copies it to every
    executor, as ``--py-files`` would do at submit time.
    """
    if spark.conf.get(_SHIPPED_KEY, None):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.realpath(tempfile.mkdtemp(prefix="chargegrid-pyfiles-"))
    archive = shutil.make_archive(os.path.join(target, "chargegrid"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, archive)
