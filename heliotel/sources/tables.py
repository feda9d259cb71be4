"""Readers for the stored tables.

Every reader returns a lazy DataFrame, so projections and filters applied
later reach the Parquet scan (column pruning, pushed filters, partition
pruning on ``event_date``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotel.functions.catalog import HISTORY_SIGNALS, Catalog

TABLES = ("signal_catalog", "upload_files", "upload_lines", "telemetry_frames",
          "telemetry_state", "telemetry_history")

HISTORY_COLUMNS = ("id", "timestamp", "created_at", "source_id") + HISTORY_SIGNALS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder ``<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    """The catalog under ``root``, read once per version of its files.

    The catalog is a small, fixed-size table that nearly every job needs to
    build its plan; a changed file (size or modification time) is read again.
    """
    path = table_path(root, "signal_catalog")
    key = (path, _version(spark, path))
    if key not in _CATALOGS:
        _CATALOGS[key] = Catalog.from_table(read_table(spark, root, "signal_catalog"))
    return _CATALOGS[key]


_CATALOGS: dict = {}


def _version(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getFileStatus(p)
    if not st.isDirectory():
        return (st.getLen(), st.getModificationTime())
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(p)))



def event_date(ts) -> "F.Column":
    """UTC calendar date of epoch milliseconds (0 gives 1970-01-01), whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(ts / F.lit(86_400_000)).cast("int"))

