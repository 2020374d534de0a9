"""Streaming jobs over a store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources.tables import read_table, table_path
from ..streaming.billing import read_latest_billing, run_latest_billing_stream


def billing_latest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the store's billing records into the latest-record table and return it.

    The trailing ``*`` lets the source be a single file as well as a folder of part files.
    """
    read_table(spark, root, "ano")  # a missing table is an error, not an empty stream
    base = work_dir(spark, "billing_latest_stream")
    sink, checkpoint = os.path.join(base, "latest"), os.path.join(base, "checkpoint")
    query = run_latest_billing_stream(spark, table_path(root, "ano") + "*", sink, checkpoint)
    query.awaitTermination()
    return read_latest_billing(spark, sink)
