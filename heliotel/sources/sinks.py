"""Sinks: table creation, repeatable loads, quarantine, CSV and JSON exports.

A load writes to several tables and shows all of its rows at once (see
:mod:`heliotel.sources.loads`). A load that is run again with the same id
replaces exactly its own rows and never touches those of other loads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliotel.functions.catalog import Catalog, history_schema, state_schema
from heliotel.sources import loads

REPORT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("source_id", T.StringType()), T.StructField("loaded", T.LongType()),
    T.StructField("accepted", T.LongType()), T.StructField("failed", T.LongType())])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType(), False),
    T.StructField("seq", T.LongType(), True),
    T.StructField("file_id", T.LongType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("source_id", T.StringType(), True),
    T.StructField("timestamp", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("reasons", T.ArrayType(T.StringType()), True),
    T.StructField("load_id", T.StringType(), False),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote in this run and no longer needs."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by=()) -> bool:
    """Create an empty table at ``path`` unless one exists; True when it was created."""
    if path_exists(spark, path):
        return False
    w = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return True


def ensure_tables(spark: SparkSession, base: str, catalog: Catalog) -> dict[str, bool]:
    """State, history and quarantine tables under ``base``, created when absent."""
    return {
        "telemetry_state": ensure_table(spark, f"{base}/telemetry_state", state_schema(catalog)),
        "telemetry_history": ensure_table(spark, f"{base}/telemetry_history", history_schema(), ["event_date"]),
        "quarantine": ensure_table(spark, f"{base}/quarantine", QUARANTINE_SCHEMA, ["load_id"]),
    }


class Load:
    """One run of a load: writes rows to tables, then shows them all with :meth:`commit`."""

    def __init__(self, spark: SparkSession, load_id: str):
        self.spark, self.load_id, self.attempt, self.tables = spark, load_id, uuid.uuid4().hex, []

    def write(self, df: DataFrame, table: str, partition_by=()) -> None:
        loads.write_attempt(df, table, self.load_id, self.attempt, partition_by)
        self.tables.append(table)

    def quarantine(self, rejected: DataFrame, table: str, kind: str) -> None:
        """Write rejected rows (frames or CSV lines) with their reasons."""
        cols = [F.lit(kind).alias("kind")]
        for f in QUARANTINE_SCHEMA.fields:
            if f.name not in ("kind", "load_id"):
                c = F.col(f.name) if f.name in rejected.columns else F.lit(None)
                cols.append(c.cast(f.dataType).alias(f.name))
        self.write(rejected.select(*cols), table)

    def commit(self) -> None:
        """Show the rows written so far; one log entry for each store that holds some of the tables."""
        stores: dict = {}
        for table in self.tables:
            store, name = loads.store_of(table)
            stores.setdefault(store, []).append(name)
        for store, names in stores.items():
            loads.LoadLog(self.spark, store).commit(self.load_id, self.attempt, names)


def quarantined(rejected: DataFrame, path: str, load_id: str, kind: str) -> DataFrame:
    """Write rejected rows to the quarantine table and return them as it holds them."""
    load = Load(rejected.sparkSession, load_id)
    load.quarantine(rejected, path, kind)
    load.commit()
    stored = read_load_table(rejected.sparkSession, path, QUARANTINE_SCHEMA)
    return stored.filter((F.col("load_id") == load_id) & (F.col("kind") == kind)).select(*rejected.columns)


def read_load_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a table that loads write to, with its declared schema plus ``load_id``."""
    return loads.read_committed(spark, path, schema)


def write_csv_lines(lines: DataFrame, header: str, path: str) -> None:
    """Write CSV text files, each starting with ``header``; ``lines`` has a ``line`` column.

    The lines are already formatted (Spark's CSV writer would quote cells), so
    each partition is written as one text file with the header prepended in
    the same task: no shuffle and no single-task merge.
    """
    def with_header(batches):
        import pandas as pd
        yield pd.DataFrame({"line": [header]})
        for b in batches:
            yield b[["line"]]

    lines.select("line").mapInPandas(with_header, "line string").write.mode("overwrite").text(path)


def write_json_lines(docs: DataFrame, path: str) -> None:
    """Write newline-delimited JSON from a ``json`` string column."""
    docs.select(F.col("json").alias("value")).write.mode("overwrite").text(path)
