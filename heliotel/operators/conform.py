"""Type checking against the catalog and splitting of accepted and rejected rows.

A live-feed frame carries every signal as a double. ``conform_types`` casts
each to its catalog type and lists the cells that do not fit, as
``"<signal>:<reason>"`` strings, timestamp first and then catalog order:

* ``timestamp:missing``  event time absent
* ``not_number``         (text input only) a cell that is not a plain number
* ``not_finite``         NaN or infinite reading
* ``not_boolean``        a flag other than 0 or 1
* ``not_integer``        a fraction in an integer signal
* ``out_of_range``       an integer outside its type's range

A frame with an empty list is accepted. The check is a pure per-row
projection that runs map-side, and a frame's reasons never depend on other
frames. The per-signal expressions are generated as SQL text and parsed once
by Spark, which keeps plan construction cheap for hundreds of signals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotel.functions.catalog import INTEGER_RANGES, Catalog, Signal

FRAME_META = ("seq", "received_at", "source_id", "timestamp")

# Largest double below 2^63; uint64 readings above it do not fit a BIGINT.
_MAX_INT64_DOUBLE = "9223372036854774784D"


def q(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _bounds(sig: Signal) -> tuple[str, str]:
    lo, hi = INTEGER_RANGES[sig.data_type]
    return f"{float(lo)!r}D", (_MAX_INT64_DOUBLE if hi >= 2 ** 63 - 1 else f"{float(hi)!r}D")


def reason_sql(sig: Signal, v: str, numeric_ok: str | None = None) -> str:
    """SQL for the reason value ``v`` does not fit ``sig``, or NULL when it fits or is NULL.

    ``numeric_ok`` is a condition for text input: false means the cell was
    supplied but is not a plain number.
    """
    p = sig.name + ":"
    arms = []
    if numeric_ok is not None:
        arms.append(f"WHEN NOT ({numeric_ok}) THEN {sql_str(p + 'not_number')}")
    arms.append(f"WHEN isnan({v}) OR abs({v}) = double('Infinity') THEN {sql_str(p + 'not_finite')}")
    if sig.is_flag:
        arms.append(f"WHEN {v} NOT IN (0D, 1D) THEN {sql_str(p + 'not_boolean')}")
    elif sig.is_integer:
        lo, hi = _bounds(sig)
        arms.append(f"WHEN {v} <> floor({v}) THEN {sql_str(p + 'not_integer')}")
        arms.append(f"WHEN {v} < {lo} OR {v} > {hi} THEN {sql_str(p + 'out_of_range')}")
    return "CASE " + " ".join(arms) + " END"


def penalty_sql(sig: Signal, v: str) -> str:
    """SQL that is 0 when ``v`` is NULL or fits the type, and positive or NaN otherwise.

    ``x * 0`` is NaN exactly for NaN and infinite ``x``; ``x * (x - 1)`` is 0
    exactly for the flags 0 and 1; ``x - floor(x)`` is 0 exactly for whole
    numbers. Every term is non-negative, so a sum of penalties is 0 only when
    each one is.
    """
    if sig.is_flag:
        term = f"abs({v} * ({v} - 1D))"
    elif sig.is_integer:
        lo, hi = _bounds(sig)
        term = f"abs({v} - floor({v})) + greatest({lo} - {v}, 0D, {v} - {hi})"
    else:
        term = f"{v} * 0D"
    return f"coalesce({term}, 0D)"


def typed_sql(sig: Signal, v: str) -> str:
    """SQL for ``v`` (a double) in the signal's Spark type, assuming it fits."""
    if sig.is_flag:
        return f"({v} = 1D)"
    if sig.is_integer:
        return f"CAST({v} AS {sig.spark_type})"
    return v


def _raw(frames: DataFrame, sig: Signal) -> str:
    return f"CAST({q(sig.name)} AS DOUBLE)" if sig.name in frames.columns else "CAST(NULL AS DOUBLE)"


def acceptance(frames: DataFrame, catalog: Catalog) -> Column:
    """Predicate over raw frame columns: true when the frame's errors list would be empty."""
    terms = [penalty_sql(s, q(s.name)) for s in catalog.signals if s.name in frames.columns]
    return F.expr(f"`timestamp` IS NOT NULL AND ({' + '.join(terms) or '0D'}) = 0D")


def typed_sql_columns(frames: DataFrame, catalog: Catalog, signals=None, checked: bool = False) -> list[str]:
    """SQL for seq, received_at, source_id (null read as 'latest'), timestamp and the typed signals.

    Without ``checked`` the rows are assumed to pass ``acceptance``; with it,
    a value that does not fit becomes NULL. Doubles pass through as the same
    column: re-aliasing a column that the acceptance filter mentions would
    multiply the optimizer's inferred constraints.
    """
    names = set(signals) if signals is not None else None
    types = dict(frames.dtypes)
    ts = "`timestamp`" if types.get("timestamp") == "bigint" else "CAST(`timestamp` AS BIGINT) AS `timestamp`"
    cols = ["seq", "received_at", "coalesce(source_id, 'latest') AS source_id", ts]
    for s in catalog.signals:
        if names is not None and s.name not in names:
            continue
        if not checked and s.spark_type == "DOUBLE" and types.get(s.name) == "double":
            cols.append(q(s.name))
            continue
        v = _raw(frames, s)
        typed = typed_sql(s, v)
        if checked:
            typed = f"CASE WHEN ({reason_sql(s, v)}) IS NULL THEN {typed} END"
        cols.append(f"{typed} AS {q(s.name)}")
    return cols




def errors_sql(frames: DataFrame, catalog: Catalog) -> str:
    """SQL for the errors list: timestamp first, then the signals in catalog order."""
    parts = ["CASE WHEN `timestamp` IS NULL THEN 'timestamp:missing' END"]
    parts += [reason_sql(s, q(s.name)) for s in catalog.signals if s.name in frames.columns]
    return f"array_compact(array({', '.join(parts)}))"


def errors_column(frames: DataFrame, catalog: Catalog) -> Column:
    """The errors list as a column."""
    return F.expr(errors_sql(frames, catalog))


def conform_types(frames: DataFrame, catalog: Catalog) -> DataFrame:
    """Typed frames with their ``errors`` list, one output row per input row.

    Signals absent from the input are added as NULL; values that do not fit
    their type are NULL and named in ``errors``.
    """
    return frames.selectExpr(*typed_sql_columns(frames, catalog, checked=True),
                             f"{errors_sql(frames, catalog)} AS errors")


def accepted_frames(frames: DataFrame, catalog: Catalog, columns=None, distinct: bool = True) -> DataFrame:
    """Accepted frames, one row per seq, typed, limited to ``columns`` (signal names).

    Rows sharing a seq are copies of one delivery, so the type check runs
    before de-duplication, and de-duplication is a ``distinct`` over only the
    requested columns (a hash aggregate with map-side combine). With
    ``distinct=False`` copies are kept, for a caller that removes them after
    a shuffle it needs anyway (see :func:`heliotel.operators.sequences.colocate`).
    """
    typed = frames.filter(acceptance(frames, catalog)).selectExpr(*typed_sql_columns(frames, catalog, columns))
    return typed.distinct() if distinct else typed


def split_rejects(frames: DataFrame, catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) frames, one row per seq.

    Rejected rows carry seq, source_id, timestamp, received_at and ``reasons``
    for a quarantine table; the reason lists are computed for rejected rows
    only. Accepted rows are the typed frames.
    """
    ok = acceptance(frames, catalog)
    accepted = frames.filter(ok).selectExpr(*typed_sql_columns(frames, catalog)).distinct()
    bad = frames.filter(~ok)
    rejected = (bad.select("seq", F.expr("coalesce(source_id, 'latest') AS source_id"),
                           F.col("timestamp").cast("long").alias("timestamp"), "received_at",
                           errors_column(bad, catalog).alias("reasons"))
                .distinct())
    return accepted, rejected


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Per reason: rejected frames (``rejected`` has one row per seq) and distinct keys."""
    per = rejected.select("seq", "source_id", F.explode("reasons").alias("reason"))
    return per.groupBy("reason").agg(F.count("*").alias("frames"),
                                     F.count_distinct("source_id").alias("sources"))
