"""Drives of the live feed as CSV drive logs that the batch upload can load again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.functions.catalog import Catalog
from heliotel.operators.conform import sql_str
from heliotel.operators.episodes import FRAME_ORDER
from heliotel.operators.sequences import colocate, last_known, running_count, with_bucket, with_previous
from heliotel.operators.state import csv_cells_sql

POSITION_DECIMALS, CELL_DECIMALS = 6, 3


def drive_log_lines(typed: DataFrame, catalog: Catalog, gap_ms: int = 300_000, key: str = "source_id") -> DataFrame:
    """Lines of one log per drive: key, drive_no, line_no (0 is the header) and line.

    A drive ends where more than ``gap_ms`` pass without a frame. Frames are
    turned to text first, so that one narrow column travels with the order
    columns, and repeated deliveries go in the shuffle that the order needs.
    """
    names = ["timestamp"] + catalog.names
    decimals = {s.name: CELL_DECIMALS for s in catalog.cells} | {"lat": POSITION_DECIMALS, "lon": POSITION_DECIMALS}
    lines = typed.selectExpr(key, *FRAME_ORDER, f"concat_ws(',', {', '.join(csv_cells_sql(dict(typed.dtypes), names, 2, decimals))}) AS line")
    rows = with_previous(colocate(with_bucket(lines, "timestamp"), [key], dedupe=True), [key], FRAME_ORDER, [])
    rows = rows.withColumns({"first": ~F.col("has_prev") | (F.col("timestamp") - F.col("prev_timestamp") > gap_ms), "each": F.lit(True)})
    rows = running_count(running_count(rows, [key], FRAME_ORDER, "first", "drive_no"), [key], FRAME_ORDER, "each", "place")
    rows = last_known(rows.withColumn("begin", F.when(F.col("first"), F.col("place"))), [key], FRAME_ORDER, ["begin"])
    one = "named_struct('line_no', CAST(place - begin + 1 AS INT), 'line', line)"
    header = f"named_struct('line_no', 0, 'line', {sql_str(','.join(names))})"
    return rows.selectExpr(f"coalesce({key}, '') AS {key}", "CAST(drive_no AS INT) AS drive_no", f"inline(if(first, array({header}, {one}), array({one})))")


def write_drive_logs(lines: DataFrame, path: str, key: str = "source_id") -> None:
    """Write one text file per drive, header first, to ``<path>/<key>=<car>/drive_no=<n>``.

    A drive is sorted and written by one task, which streams it and spills what does not fit.
    """
    n_tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (lines.repartition(n_tasks, key, "drive_no").sortWithinPartitions(key, "drive_no", "line_no")
     .select(key, "drive_no", "line").write.partitionBy(key, "drive_no").text(path))
