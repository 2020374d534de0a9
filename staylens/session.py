"""Spark session helpers.

``build_session`` gives a session tuned for these jobs: adaptive query
execution (runtime partition coalescing, skew-join splitting, rebalance of
skewed write partitions) and UTC timestamps.  ``work_dir`` returns the shared
folder jobs use to cut lineage or stage tables: the cluster's
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Target size of a shuffle partition after coalescing, and of a scan split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "staylens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``shuffle_partitions`` is the number of partitions a shuffle starts with:
    size it so one partition holds at most a few hundred MB of the largest
    shuffle at the target scale (for example the stay and procedure tables
    divided by 128 MB); adaptive execution then coalesces small partitions
    to the advisory size and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Queries that start within the block run under ``settings``; the session's own come back after it."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint directory.

    The checkpoint directory is read from the session.  When it is unset and
    the session is local, a temporary folder is created and registered as the
    checkpoint directory; on a cluster an unset directory is an error, since a
    machine-local folder would not be visible to every executor.  The path keeps
    its scheme (``file:``, ``hdfs:``, ...), so it never moves to another file system.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="staylens-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
