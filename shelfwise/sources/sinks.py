"""Report sinks: dated datasets that a rerun of the same date replaces.

Layout: ``<root>/<report>/report_date=<YYYY-MM-DD>/``. A folder whose write
finished has the committer's ``_SUCCESS`` marker; one without it is the partial
output of a stopped run and is written again. A rerun writes beside a finished
folder and changes places with it at the end, so that readers find the old
dataset until the new one is whole. Other dates are never touched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.rules import DEFAULT_RULES, Rules

SYSTEM_WIDE_DATASET = "system_wide_holds"
NINETY_DAY_DATASET = "90_day_holds"
NO_COPIES_DATASET = "holds_no_copies"
SHEET = "sheet"


def date_path(root: str, report: str, as_of: dt.date) -> str:
    return f"{root.rstrip('/')}/{report}/report_date={as_of.isoformat()}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a dataset folder holds a finished write."""
    fs, jpath = _fs_and_path(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, "_SUCCESS")
    return bool(fs.exists(jpath)) and bool(fs.exists(marker))


# A run stages its reports below <root>/_runs/report_date=<date>/<run>/. Runs are
# numbered, so the last one of a date is known after a restart.
STAGED = "_STAGED"


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """What lies directly below a folder, by name; nothing if it doesn't exist."""
    fs, folder = _fs_and_path(spark, path)
    if not fs.exists(folder):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(folder) if s.isDirectory())


def _runs(spark: SparkSession, root: str, as_of: dt.date) -> list[str]:
    return subfolders(spark, f"{root.rstrip('/')}/_runs/report_date={as_of.isoformat()}")


def start_run(spark: SparkSession, root: str, as_of: dt.date) -> str:
    """A new staging folder, after all earlier ones of the date."""
    number = len(_runs(spark, root, as_of)) + 1
    run = f"{root.rstrip('/')}/_runs/report_date={as_of.isoformat()}/{number:06d}"
    fs, folder = _fs_and_path(spark, run)
    fs.mkdirs(folder)
    return run


def last_run(spark: SparkSession, root: str, as_of: dt.date) -> str | None:
    runs = _runs(spark, root, as_of)
    return runs[-1] if runs else None


def mark_staged(spark: SparkSession, run: str) -> None:
    """Record that a run has staged all its reports."""
    fs, marker = _fs_and_path(spark, f"{run}/{STAGED}")
    fs.create(marker).close()


def is_staged(spark: SparkSession, run: str) -> bool:
    fs, marker = _fs_and_path(spark, f"{run}/{STAGED}")
    return bool(fs.exists(marker))


def publish_staged(spark: SparkSession, root: str, run: str, reports: list[str], as_of: dt.date) -> None:
    """Move a run's staged reports to their date folders; calling it again finishes what is left.

    The folder that a report replaces moves into the run's own folder, so
    nothing is deleted and the earlier version can still be looked up.
    """
    for report in reports:
        fs, staged = _fs_and_path(spark, date_path(run, report, as_of))
        if not fs.exists(staged):
            continue
        _, target = _fs_and_path(spark, date_path(root, report, as_of))
        if fs.exists(target):
            _, replaced = _fs_and_path(spark, f"{run}/replaced/{report}")
            fs.mkdirs(replaced.getParent())
            _move(fs, target, replaced)
        fs.mkdirs(target.getParent())
        _move(fs, staged, target)


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def replace_folders(spark: SparkSession, staged: dict[str, str]) -> None:
    """Put each staged folder (value) in place of another (key): all of them, or none if a move fails.

    Replaced folders stay beside the staged ones, so nothing is deleted.
    """
    moved = []

    def move(fs, source, target):
        fs.mkdirs(target.getParent())
        _move(fs, source, target)
        moved.append((fs, source, target))

    try:
        for path, new in staged.items():
            fs, target = _fs_and_path(spark, path)
            if fs.exists(target):
                move(fs, target, _fs_and_path(spark, f"{new}-replaced")[1])
            move(fs, _fs_and_path(spark, new)[1], target)
    except BaseException:
        for fs, source, target in reversed(moved):
            _move(fs, target, source)
        raise


def write_datasets(spark: SparkSession, frames: dict[str, DataFrame], fmt: str = "parquet",
                   partition_by: tuple[str, ...] = ()) -> None:
    """Write each DataFrame to its path; finished datasets there stay until all new ones are whole."""
    paths = {path: path for path in frames}
    if any(is_complete(spark, path) for path in frames):
        run = uuid.uuid4().hex
        # Spark doesn't read folders whose names begin with an underscore.
        parts = {path: path.rsplit("/", 1) for path in frames}
        paths = {path: f"{parent}/_staged/{run}/{name}" for path, (parent, name) in parts.items()}
    for path, df in frames.items():
        writer = df.write.mode("overwrite").format(fmt).partitionBy(*partition_by)
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.save(paths[path])
    if any(new != path for path, new in paths.items()):
        replace_folders(spark, paths)


@contextmanager
def _held(df: DataFrame):
    """Keep a report's rows cached while it is written: a sorted write samples
    its input for range bounds before writing it, and report rows are small
    (one per target), so they are computed once instead of twice."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def write_report(df: DataFrame, root: str, report: str, as_of: dt.date,
                 fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Publish a report under its date, replacing an earlier run of that date.

    ``df`` should already be sorted; a sorted DataFrame is written as
    range-partitioned files in order. CSV output carries a header.
    ``partition_by`` splits the date's folder into one part per value.
    """
    path = date_path(root, report, as_of)
    with _held(df) as rows:
        write_datasets(df.sparkSession, {path: rows}, fmt, partition_by)
    return path


def write_by_department(df: DataFrame, root: str, as_of: dt.date,
                        rules: Rules = DEFAULT_RULES, fmt: str = "parquet") -> str:
    """Publish the no-copies report as an 'all' part plus one part per department.

    Parts are ``sheet=<name>`` folders below the date folder. The date folder
    is replaced as a whole, so a department that is empty on a rerun loses its
    stale part. Rows are range-partitioned by (sheet, active holds desc), so
    each part's files are in report order and no department is written by a
    single task.
    """
    # Each row goes to its department and to 'all', generated in one pass.
    parts = df.withColumn(SHEET, F.explode(F.array(F.col("sort_to_sheet"),
                                                   F.lit(rules.departments[0]))))
    order = [F.col(SHEET), F.desc_nulls_first("count_active_holds")]
    if "record_id" in df.columns:
        order.append(F.col("record_id"))
    path = date_path(root, NO_COPIES_DATASET, as_of)
    with _held(parts) as rows:
        ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        write_datasets(df.sparkSession, {path: ordered}, fmt, (SHEET,))
    return path


class IncompleteReport(RuntimeError):
    """A report date folder holds the partial output of a stopped run."""


def read_report(spark: SparkSession, root: str, report: str, as_of: dt.date,
                fmt: str = "parquet") -> DataFrame:
    """Read a published report of a date; refuses a folder whose write did not finish."""
    path = date_path(root, report, as_of)
    if not is_complete(spark, path):
        raise IncompleteReport(f"{path} has no finished write; rerun the date")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    return reader.load(path)
