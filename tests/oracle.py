"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("hold_requests", "hold_history", "loan_history", "record_metadata", "volume_links", "bib_records",
          "patron_records", "item_records", "checkouts", "order_lines", "varfields",
          "material_types", "library_locations", "library_branches")

LIB = Path(__file__).resolve().parent.parent / "shelfwise"


def sql_text(name: str) -> str:
    """The reference SQL file of a query, found anywhere in the library."""
    found = sorted(LIB.rglob(f"{name}.sql"))
    if not found:
        raise FileNotFoundError(name)
    return found[0].read_text()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False) -> int:
    cols, expected = rows_of_duck(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    if ordered:
        assert got == expected
    else:
        cg, ce = collections.Counter(got), collections.Counter(expected)
        if cg != ce:
            extra = list((cg - ce).elements())[:5]
            missing = list((ce - cg).elements())[:5]
            raise AssertionError(f"{len(got)} vs {len(expected)} rows; extra {extra}; missing {missing}")
    return len(got)
