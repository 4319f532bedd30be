"""Parallel extracts from the library database.

A relation is read as key ranges in parallel. The first range is open below
(and takes NULL keys) and the last is open above, so rows outside the given
bounds are still read exactly once, whatever the bounds and range count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FETCH_SIZE = 5000


def range_predicates(key: str, lower: int | None, upper: int | None, partitions: int) -> list[str]:
    """SQL predicates of ``partitions`` disjoint key ranges covering every row.

    Without bounds, as an empty relation has none, one range covers all.
    """
    partitions = max(1, int(partitions))
    if partitions == 1 or lower is None or upper is None or upper <= lower:
        return ["1 = 1"]
    stride = max(1, (upper - lower) // partitions)
    bounds = [lower + stride * i for i in range(1, partitions)]
    bounds = sorted(set(b for b in bounds if lower < b < upper)) or [lower + 1]
    preds = [f"{key} < {bounds[0]} OR {key} IS NULL"]
    preds += [f"{key} >= {lo} AND {key} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{key} >= {bounds[-1]}")
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, lower: int,
              upper: int, partitions: int, fetch_size: int = DEFAULT_FETCH_SIZE,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC as parallel key ranges (one task per range)."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, table, predicates=range_predicates(key, lower, upper, partitions),
                           properties=props)


def read_ranges(source: DataFrame, key: str, lower: int, upper: int,
                partitions: int) -> DataFrame:
    """Apply the same range split to a DataFrame that stands in for the relation.

    Each range becomes one filtered scan; on Parquet the key filter prunes
    row groups by their min/max statistics.
    """
    parts = [source.filter(F.expr(p)) for p in range_predicates(key, lower, upper, partitions)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
