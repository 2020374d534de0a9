"""Comparison helpers for tests."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["rsa", "rsa_um", "actes", "das", "med", "ano", "leg_text", "tarifs_ghs",
          "tarifs_supp", "ipa_lists", "ccam_labels", "ghm_groups", "tra", "tarifs_exb"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str, ordered: bool = False):
    """The DataFrame's rows equal the SQL's rows, as a multiset (or a list)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(x) for x in r) for r in s_rows]
    d = [tuple(_norm(x) for x in r) for r in d_rows]
    if not ordered:
        s, d = sorted(s, key=_key), sorted(d, key=_key)
    assert len(s) == len(d), (len(s), len(d))
    for a, b in zip(s, d):
        assert a == b, (a, b)
