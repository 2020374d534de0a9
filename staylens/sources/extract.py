"""Scoping reads to chosen extracts.

An extract is one facility's monthly delivery: ``(finess, annee, mois)``.
On a store written partitioned by those columns the filter prunes whole
folders; on a flat table it is pushed into the Parquet scan as row-group
filters.  Column names can be lower-cased, as some readers of the raw files
produce upper-case names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lookups import checked_broadcast
from .error_files import with_parsed_fields
from .schemas import STAY_KEY


def lower_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def scan_extract(rsa: DataFrame, finess: Sequence[str] = (), annee: int = 2023,
                 mois: Sequence[int] = (12,), tolower_names: bool = True) -> DataFrame:
    """Rows of ``rsa`` in the chosen extracts, copies included.

    ``finess`` is matched exactly as a string (leading zeros count); an
    empty list means every facility.
    """
    df = lower_names(rsa) if tolower_names else rsa
    cond = (F.col("annee") == F.lit(annee)) & F.col("mois").isin([int(m) for m in mois])
    if finess:
        cond = cond & F.col("finess").isin([str(f) for f in finess])
    return df.where(cond)


# Let Spark drop most rows of other stays with a Bloom filter before it shuffles the rest.  By default it does so only
# from 10 GB of rows on, and for at most 10 MB of stays.  The filter takes 4 MB: 2 % of other rows pass at 4 million stays.
SCOPE_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": str(2**62),
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**25),
    # One filter for a join, on its first key.
    "spark.sql.optimizer.runtimeFilter.number.threshold": "1",
    # Only counted stays are broadcast: the size of their files says little about their size in memory.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def scope_tables(tables: Mapping[str, DataFrame], finess: Sequence[str] = (), annee: int = 2023,
                 mois: Sequence[int] = (12,)) -> dict[str, DataFrame]:
    """``tables`` of a store, limited to the stays of the chosen extracts.

    ``rsa`` keeps the rows of these extracts.  Tables with a stay key keep the rows of their stays, and
    ``leg_text`` the lines that name one; other tables stay whole.  The stay keys reach the other tables as a
    broadcast while they are few; beyond that Spark joins by shuffle.  Read the tables under ``SCOPE_SETTINGS``
    to have it drop most other rows first.
    """
    stays = scan_extract(tables["rsa"], finess, annee, mois)
    distinct = stays.select(*STAY_KEY).distinct()
    keys = checked_broadcast(distinct)
    # Stay numbers restart in every facility, so only a hash of the whole key makes a useful filter.
    # Spark makes none of aggregated rows.
    hashed = lambda df: df.withColumn("_stay", F.xxhash64(*STAY_KEY))
    many = hashed(stays.select(*STAY_KEY)) if keys is distinct else None
    out = {"rsa": stays}
    for name, df in tables.items():
        if name == "leg_text":
            named = with_parsed_fields(df).select(*df.columns, *[
                F.get("fields", F.lit(i)).alias(k) for i, k in enumerate(STAY_KEY)])
            out[name] = named.join(keys, STAY_KEY, "left_semi").select(*df.columns)
        elif name != "rsa" and {*STAY_KEY} <= {*df.columns}:
            found = df.join(keys, STAY_KEY, "left_semi") if many is None else hashed(df).join(many, ["_stay", *STAY_KEY], "left_semi")
            out[name] = found.select(*df.columns)
        elif name != "rsa":
            out[name] = df
    return out
