"""Uploaded CSV drive logs held as lines: ``(file_id, line_no, line)``.

Line 0 of a file is its header; data lines follow. One trailing carriage
return is dropped from every line, lines that are then empty are skipped,
and every comma separates (there is no quoting). Headers are resolved once
per file; the small per-file result is joined to the lines, so no line is
parsed more than once and no file is gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotel.functions.catalog import Catalog, Signal
from heliotel.functions.keys import source_key, strip_ws
from heliotel.functions.numbers import PLAIN_DECIMAL, leading_number
from heliotel.operators.conform import _bounds, q, sql_str, typed_sql

TIMESTAMP = "timestamp"


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as lines ``(file_name, line_no, line)`` with line 0 the header.

    Files are read whole (``wholetext``) so that line numbers follow file
    order; each file is one task.
    """
    raw = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("file_name"))
    parts = raw.select("file_name", F.posexplode(F.split("value", "\n", -1)).alias("line_no", "line"))
    # A final newline leaves one empty piece that is not a line of the file.
    last = F.max("line_no").over(Window.partitionBy("file_name"))
    return (parts.withColumn("_last", last)
            .filter(~((F.col("line_no") == F.col("_last")) & (F.col("line") == "")))
            .drop("_last").withColumn("line_no", F.col("line_no").cast("int")))


def files_from_paths(spark: SparkSession, path: str, source_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(lines, files) tables for CSV files on disk, in the layout of the upload tables.

    ``file_id`` is a stable 64-bit hash of the file path, ``received_at`` the
    file's modification time and ``source_id`` the given key (null: 'latest').
    """
    lines = lines_from_files(spark, path).withColumn("file_id", F.xxhash64("file_name"))
    meta = (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_modification_time").alias("received_at"))
            .withColumn("file_id", F.xxhash64("file_name"))
            .withColumn("source_id", F.lit(source_id).cast("string")))
    return lines.select("file_id", "line_no", "line"), meta.select("file_id", "source_id", "file_name", "received_at")


def text_of(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def header_names(lines: DataFrame) -> DataFrame:
    """Per file with a header line: ``names`` (trimmed, in order) and ``crlf``."""
    h = lines.filter(F.col("line_no") == 0)
    return h.select("file_id", F.transform(F.split(text_of(F.col("line")), ",", -1), strip_ws).alias("names"),
                    F.col("line").endswith("\r").alias("crlf"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines: line_no above 0, not empty once the trailing carriage return is removed."""
    t = text_of(F.col("line"))
    return (lines.filter((F.col("line_no") > 0) & (t != ""))
            .withColumn("cells", F.split(t, ",", -1)))


def csv_ingest(lines: DataFrame) -> DataFrame:
    """One row per data line and header position: file_id, line_no, column_pos, column_name, cell."""
    heads = header_names(lines).select("file_id", "names")
    d = data_lines(lines).join(heads, "file_id")
    e = d.select("file_id", "line_no", "cells", F.posexplode("names").alias("p", "column_name"))
    return e.select("file_id", "line_no", (F.col("p") + 1).cast("int").alias("column_pos"), "column_name",
                    F.try_element_at("cells", (F.col("p") + 1).cast("int")).alias("cell"))


def _resolver(catalog: Catalog) -> Column:
    """Map from lower-cased name to catalog spelling, with 'timestamp' added."""
    pairs = [(TIMESTAMP, TIMESTAMP)] + [(k, v) for k, v in catalog.by_lower.items() if k != TIMESTAMP]
    return F.expr("map(" + ", ".join(f"{sql_str(k)}, {sql_str(v)}" for k, v in pairs) + ")")


def header_resolution(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Per file and header position: header_name, resolved catalog name and status
    ('exact', 'case', 'duplicate' or 'unknown')."""
    heads = header_names(lines)
    e = heads.select("file_id", F.posexplode("names").alias("p", "header_name"))
    e = e.withColumn("resolved", F.element_at(_resolver(catalog), F.lower("header_name")))
    first = F.min("p").over(Window.partitionBy("file_id", "resolved"))
    status = (F.when(F.col("resolved").isNull(), "unknown")
              .when(first < F.col("p"), "duplicate")
              .when(F.col("header_name") == F.col("resolved"), "exact")
              .otherwise("case"))
    return e.select("file_id", (F.col("p") + 1).cast("int").alias("column_pos"), "header_name", "resolved",
                    status.alias("status"))


def coerce_numeric(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Leading-number reading of every cell under a timestamp or catalog column.

    The known positions of a file are joined to its lines, which are split into cells only after that.
    """
    resolver = _resolver(catalog)
    at = F.transform("names", lambda n, p: F.when(F.element_at(resolver, F.lower(n)).isNotNull(), p + 1))
    known = header_names(lines).select("file_id", F.array_compact(at).alias("known"))
    cells = (data_lines(lines.join(known, "file_id")).select("file_id", "line_no", "cells", F.explode("known").alias("column_pos"))
             .select("file_id", "line_no", "column_pos", F.try_element_at("cells", "column_pos").alias("cell")))
    v = leading_number(F.col("cell"))
    return cells.select("file_id", "line_no", "column_pos", v.alias("value"),
                        F.when(v.isNull() & (F.col("cell") != ""), F.col("cell")).alias("raw"))


def header_positions(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Per file: ``_pos``, the 1-based header position of timestamp and each catalog
    signal (0 when absent; the first of repeated names wins), and layout facts."""
    heads = header_names(lines)
    resolved = F.transform("names", lambda n: F.element_at(_resolver(catalog), F.lower(n)))
    h = heads.select("file_id", "names", "crlf", resolved.alias("resolved"))
    wanted = [TIMESTAMP] + catalog.names
    pos = F.array(*[F.array_position("resolved", F.lit(n)).cast("int") for n in wanted])
    return h.select("file_id", "names", "crlf", "resolved", pos.alias("_pos"))


# Status code of one CSV cell. Reasons are looked up from the code, so each
# cell's number check runs once however often its status is used.
NOT_SUPPLIED, FITS, NOT_NUMBER, NOT_FINITE, NOT_BOOLEAN, NOT_INTEGER, OUT_OF_RANGE = range(7)
_REASONS = {NOT_NUMBER: "not_number", NOT_FINITE: "not_finite", NOT_BOOLEAN: "not_boolean",
            NOT_INTEGER: "not_integer", OUT_OF_RANGE: "out_of_range"}


def _code_sql(sig: Signal | None, c: str, pattern: str) -> str:
    """SQL for the status code of cell ``c`` under ``sig`` (None: the timestamp)."""
    x = f"TRY_CAST({c} AS DOUBLE)"
    if sig is None or sig.is_integer:
        if sig is None:
            lo, hi = "-9.2e18D", "9.2e18D"
        else:
            lo, hi = _bounds(sig)
        check = (f"CASE WHEN {x} <> floor({x}) THEN {NOT_INTEGER} "
                 f"WHEN {x} < {lo} OR {x} > {hi} THEN {OUT_OF_RANGE} ELSE {FITS} END")
    elif sig.is_flag:
        check = f"CASE WHEN {x} IN (0D, 1D) THEN {FITS} ELSE {NOT_BOOLEAN} END"
    else:
        check = f"CASE WHEN abs({x}) = double('Infinity') THEN {NOT_FINITE} ELSE {FITS} END"
    return (f"CASE WHEN {c} IS NULL OR {c} = '' THEN {NOT_SUPPLIED} "
            f"WHEN NOT ({c} RLIKE {pattern}) THEN {NOT_NUMBER} ELSE {check} END")


def _reason_sql(name: str, k: str, missing_is_error: bool) -> str:
    arr = [sql_str(f"{name}:missing") if missing_is_error else "NULL", "NULL"]
    arr += [sql_str(f"{name}:{_REASONS[i]}") for i in range(NOT_NUMBER, OUT_OF_RANGE + 1)]
    return f"element_at(array({', '.join(arr)}), {k} + 1)"


def typed_lines(lines: DataFrame, files: DataFrame, catalog: Catalog) -> DataFrame:
    """Data lines typed against the catalog.

    Columns: file_id, line_no, source_id (the file's, null read as 'latest'),
    received_at (the file's), line (as stored), timestamp, every signal typed,
    ``errors`` (timestamp first, then catalog order) and ``accepted`` (errors
    empty). A cell must be a plain decimal number fitting its type; an empty
    or missing cell means "not supplied". Unknown columns are ignored.
    Filter on ``accepted`` rather than on the errors list: it is the cheaper
    expression when the optimizer pushes the filter below the projection.
    """
    pos = header_positions(lines, catalog).select("file_id", "_pos")
    f = files.select("file_id", source_key("source_id").alias("source_id"), "received_at")
    d = data_lines(lines).join(pos, "file_id", "left").join(f, "file_id", "left")
    wanted = [None] + catalog.signals
    keep = ["file_id", "line_no", "source_id", "received_at", "line"]
    cells = [f"_c{i}" for i in range(len(wanted))]
    # Plain SQL text throughout: one call per projection keeps plan building cheap.
    d = d.selectExpr(*keep, *[f"CASE WHEN coalesce(_pos[{i}], 0) > 0 THEN try_element_at(cells, _pos[{i}]) END AS _c{i}"
                              for i in range(len(wanted))])
    pattern = sql_str(PLAIN_DECIMAL)
    d = d.selectExpr(*keep, *cells, *[f"{_code_sql(s, f'_c{i}', pattern)} AS _k{i}" for i, s in enumerate(wanted)])
    typed = [f"CASE WHEN _k0 = {FITS} THEN CAST(TRY_CAST(_c0 AS DOUBLE) AS BIGINT) END AS `timestamp`"]
    typed += [f"CASE WHEN _k{i} = {FITS} THEN {typed_sql(s, f'TRY_CAST(_c{i} AS DOUBLE)')} END AS {q(s.name)}"
              for i, s in enumerate(wanted) if s is not None]
    reasons = [_reason_sql(TIMESTAMP, "_k0", True)]
    reasons += [_reason_sql(s.name, f"_k{i}", False) for i, s in enumerate(wanted) if s is not None]
    errors = f"array_compact(array({', '.join(reasons)})) AS errors"
    worst = "greatest(" + ", ".join(f"_k{i}" for i in range(1, len(wanted))) + ")" if len(wanted) > 1 else "0"
    accepted = f"(_k0 = {FITS} AND {worst} <= {FITS}) AS accepted"
    return d.selectExpr(*keep, *typed, errors, accepted)


def layout_profile(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Per file: header width, resolved signals, unknown names, timestamp presence,
    data/short/long line counts and whether the header ends in CRLF."""
    heads = header_positions(lines, catalog)
    names_known = F.filter("resolved", lambda r: r.isNotNull() & (r != F.lit(TIMESTAMP)))
    unknown = F.transform(F.filter(F.arrays_zip("names", "resolved"), lambda z: z["resolved"].isNull()),
                          lambda z: z["names"])
    h = heads.select("file_id", F.size("names").cast("int").alias("header_columns"),
                     F.size(F.array_distinct(names_known)).cast("int").alias("signals"),
                     unknown.alias("unknown_columns"),
                     F.array_contains("resolved", TIMESTAMP).alias("has_timestamp"), "crlf")
    d = data_lines(lines).select("file_id", F.size("cells").alias("n"))
    width = h.select("file_id", "header_columns")
    counts = (d.join(width, "file_id", "left")
              .withColumn("w", F.coalesce("header_columns", F.lit(0)))
              .groupBy("file_id")
              .agg(F.count("*").alias("data_lines"), F.count_if(F.col("n") < F.col("w")).alias("short_lines"),
                   F.count_if(F.col("n") > F.col("w")).alias("long_lines")))
    files = lines.select("file_id").distinct()
    out = files.join(h, "file_id", "left").join(counts, "file_id", "left")
    return out.select(
        "file_id", F.coalesce("header_columns", F.lit(0)).alias("header_columns"),
        F.coalesce("signals", F.lit(0)).alias("signals"),
        F.coalesce("unknown_columns", F.expr("CAST(array() AS ARRAY<STRING>)")).alias("unknown_columns"),
        F.coalesce("has_timestamp", F.lit(False)).alias("has_timestamp"),
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("short_lines", F.lit(0)).cast("long").alias("short_lines"),
        F.coalesce("long_lines", F.lit(0)).cast("long").alias("long_lines"),
        F.coalesce("crlf", F.lit(False)).alias("crlf"))
