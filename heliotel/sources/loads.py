"""The load log of a store: which rows of its tables count, and which ids are taken.

A load writes its rows to new partitions ``load_id=<id>/attempt=<key>`` of every table and then adds one
entry to the store's log. Readers take, for each table and load id, the attempt that the newest entry names.
So all tables of a load change at the same moment, a failed load leaves nothing visible, and a load that is
run again replaces all its earlier rows, also where it now has fewer of them or none. Superseded rows
stay on disk, unread.

Ids are reserved in the same log before they are written, so two loads at once never share one.

Entries are numbered files. Each is written under another name first and appears by a link or rename that
fails where the number is taken, so two writers cannot both add entry ``n``. The store needs a file system
whose rename does that, as HDFS and local disks do.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY = "n bigint, load_id string, attempt string, tables array<string>, first_id bigint, last_id bigint"


def store_of(table: str) -> tuple[str, str]:
    """The store a table lies in, and the table's name there."""
    store, _, name = table.rstrip("/").rpartition("/")
    return store, name


class LoadLog:
    """The log in ``<store>/_loads``. Spark skips folders whose name begins with an underscore."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.folder = spark, f"{store}/_loads"
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self) -> DataFrame | None:
        """All entries, or None when the store has no log yet."""
        if not self.exists(self.folder):
            return None
        return self.spark.read.schema(ENTRY).json(self.folder).where("n is not null")

    def _count(self) -> int:
        if not self.exists(self.folder):
            return 0
        names = [s.getPath().getName() for s in self._fs.listStatus(self._path(self.folder))]
        return max((int(name[:-5]) for name in names if name[0].isdigit() and name.endswith(".json")), default=0)

    def _add(self, n: int, entry: dict) -> bool:
        """Add entry ``n``; False when another writer has taken that number."""
        draft = self._path(f"{self.folder}/_{uuid.uuid4().hex}")
        final = self._path(f"{self.folder}/{n:012d}.json")
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps({"n": n, **entry}).encode()))
        out.close()
        try:
            if self._fs.getScheme() == "file":  # a local rename would replace the other's entry
                os.link(draft.toUri().getPath(), final.toUri().getPath())
                return True
            return not self._fs.exists(final) and self._fs.rename(draft, final)
        except FileExistsError:
            return False
        finally:
            self._fs.delete(draft, False)

    def reserve(self, load_id: str, count: int, above: int = 0) -> int:
        """First of ``count`` consecutive ids above ``above`` that no other load has or will get.

        A load that is run again gets its own ids once more where they suffice.
        """
        while True:
            n, known = self._count(), self.entries()
            top = above
            if known is not None:
                taken = known.where("last_id is not null").select("n", "load_id", "first_id", "last_id").collect()  # one row for each load
                mine = max((r for r in taken if r["load_id"] == load_id), key=lambda r: r["n"], default=None)
                if mine is not None and mine["first_id"] > above and mine["last_id"] - mine["first_id"] + 1 >= count:
                    return mine["first_id"]
                top = max([above] + [r["last_id"] for r in taken])
            if self._add(n + 1, {"load_id": load_id, "first_id": top + 1, "last_id": top + count}):
                return top + 1

    def commit(self, load_id: str, attempt: str, tables: list[str]) -> None:
        """Make an attempt the one that readers of ``tables`` see for ``load_id``."""
        while not self._add(self._count() + 1, {"load_id": load_id, "attempt": attempt, "tables": tables}):
            pass


def write_attempt(rows: DataFrame, table: str, load_id: str, attempt: str, partition_by=()) -> None:
    """Write rows that stay unseen until the attempt is committed.

    The partitions are new, so nothing is overwritten; this mode gives each job a staging folder of its own,
    where appending jobs would share one and remove each other's files.
    """
    (rows.withColumns({"load_id": F.lit(load_id), "attempt": F.lit(attempt)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "load_id", "attempt").parquet(table))


def read_committed(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``table`` that count, with their ``load_id``. Files of other attempts are not opened."""
    store, name = store_of(table)
    log = LoadLog(spark, store)
    entries = log.entries() if log.exists(table) else None
    columns = schema.fieldNames() + ([] if "load_id" in schema.fieldNames() else ["load_id"])
    if entries is None:
        return spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != "load_id"] + [T.StructField("load_id", T.StringType())])).select(*columns)
    newest = (entries.where(F.array_contains("tables", name)).groupBy("load_id").agg(F.max_by("attempt", "n").alias("attempt")))
    stored = T.StructType([f for f in schema.fields if f.name != "load_id"]
                          + [T.StructField("load_id", T.StringType()), T.StructField("attempt", T.StringType())])
    return spark.read.schema(stored).parquet(table).join(F.broadcast(newest), ["load_id", "attempt"]).select(*columns)  # one row for each load
