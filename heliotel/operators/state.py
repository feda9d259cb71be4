"""Current-state table operators: upsert, seeding, change feed, readouts, exports.

The state table has one row per key ``id``: event time ``timestamp``, write
time ``updated_at`` and every catalog signal, typed. An upsert inserts a
new key or overwrites the columns an update supplies; columns it does not
supply keep their value, and the last write wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotel.functions.catalog import Catalog
from heliotel.functions.numbers import csv_number_sql, fixed
from heliotel.operators.conform import q
from heliotel.operators.sequences import BUCKET, colocate, last_known, parts_for, with_bucket
from heliotel.operators.signals import flag_lists
from heliotel.operators.timeline import order_number

# Initial current state written when a store is set up.
SEED_ROW = {"id": "latest", "timestamp": 0, "speed": 0.0, "soc": 100.0, "pack_voltage": 105.0}


def latest_upsert(state: DataFrame, updates: DataFrame, catalog: Catalog, order: list[str],
                  key: str = "source_id", now: Column | None = None) -> DataFrame:
    """``state`` after merging ``updates`` into it.

    Per key and column, the update's value is the last non-null one in
    ``order`` (which must be unique per key), gathered with ``max_by`` so a
    hot key is combined map-side.
    """
    ordkey = _order_key(order, updates)
    aggs = [F.expr(f"max_by({q(c)}, CASE WHEN {q(c)} IS NOT NULL THEN {ordkey} END) AS {q(c)}")
            for c in _value_columns(catalog) if c in updates.columns]
    new = updates.groupBy(F.col(key).alias("id")).agg(*aggs).withColumn("_new", F.lit(True))
    j = state.alias("o").join(new.alias("n"), "id", "full_outer")
    return (j.withColumn("_now", F.current_timestamp() if now is None else now)
            .selectExpr(*_merged_row(catalog, state.columns, new.columns)))


def change_rows(state: DataFrame, updates: DataFrame, catalog: Catalog, key: str = "source_id",
                now: Column | None = None, with_arrival: bool = False, n_updates: int = 0) -> DataFrame:
    """One row per write: the key's merged row after each of ``updates``, in arrival order.

    ``seq`` names the update and ``change`` is 'insert' for a new key's first
    write, else 'update'. Identical rows (repeated deliveries) count once.
    ``with_arrival`` adds the update's ``received_at`` and ``newest``: whether it is the key's last one.
    ``n_updates``, how many updates there are at most, bounds what one task takes of them.

    The wide updates are shuffled once, by key and time. The stored state goes to them there, one row for
    each key and time bucket, so a key with many updates never meets in one task.
    """
    order = ["received_at", "seq"]
    values = [c for c in _value_columns(catalog) if c in updates.columns]
    # Updates without an arrival time come first.
    timed = with_bucket(updates.select(key, *order, *values), F.unix_millis("received_at")).withColumn(BUCKET, F.coalesce(BUCKET, F.lit(-(2 ** 53))))
    rows = colocate(timed, [key], dedupe=True, parts=parts_for(state.sparkSession, n_updates))
    new = last_known(rows, [key], order, values).select(F.col(key).alias("id"), BUCKET, *order, *values).withColumn("_new", F.lit(True))
    # Narrow rows tell a new key's first write, and each key's last one, from the others.
    ends = timed.groupBy(F.col(key).alias("id"), BUCKET).agg(
        F.expr(f"min_by(seq, {_order_key(order, updates)}) AS _first"),
        F.max_by("seq", order_number(F.unix_micros("received_at"), 0, F.col("seq"))).alias("_last"))
    whole = Window.partitionBy("id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("id", BUCKET, F.first("_first", ignorenulls=True).over(whole).alias("_first"), F.last("_last").over(whole).alias("_last"))
    known = ends.join(state.withColumn("_old", F.lit(True)), "id", "left")
    return (new.alias("n").join(known.alias("o"), ["id", BUCKET]).withColumn("_now", F.current_timestamp() if now is None else now)
            .selectExpr(*_merged_row(catalog, state.columns, new.columns), "seq",
                        "CASE WHEN _old IS NULL AND seq = _first THEN 'insert' ELSE 'update' END AS change",
                        *(["received_at", "seq <=> _last AS newest"] if with_arrival else [])))


def _value_columns(catalog: Catalog) -> list[str]:
    return ["timestamp"] + [s.name for s in catalog.signals]


def _merged_row(catalog: Catalog, stored: list[str], supplied: list[str]) -> list[str]:
    """SQL of a state row: what the update ``n`` supplies, or else what the state ``o`` holds.

    One SQL projection for all columns keeps plan building cheap.
    """
    exprs = ["id"]
    for c in _value_columns(catalog):
        o = f"o.{q(c)}" if c in stored else "NULL"
        n = f"n.{q(c)}" if c in supplied else "NULL"
        exprs.append(f"CAST(coalesce({n}, {o}) AS {_type_of(catalog, c)}) AS {q(c)}")
    exprs.insert(2, "CAST(CASE WHEN _new IS NOT NULL THEN _now ELSE o.updated_at END AS TIMESTAMP) AS updated_at")
    return exprs


def _order_key(order: list[str], updates: DataFrame) -> str:
    """SQL for the ordering of updates. Arrival time and number fit into one decimal, which a hash
    aggregate can hold; other orderings are compared as a struct, which needs a sort."""
    if [updates.schema[c].dataType.typeName() for c in order] == ["timestamp", "long"]:
        return (f"CAST(unix_micros({q(order[0])}) AS DECIMAL(38, 0)) * CAST(10000000000000000000 AS DECIMAL(20, 0)) "
                f"+ CAST({q(order[1])} AS DECIMAL(38, 0))")
    return "struct(" + ", ".join(q(c) for c in order) + ")"


def _type_of(catalog: Catalog, c: str) -> str:
    if c == "timestamp":
        return "bigint"
    return catalog.by_name[c].spark_type.lower()


def seed_if_absent(state: DataFrame, seed: DataFrame, key: str = "id") -> DataFrame:
    """Insert seed rows whose key is new; existing keys are left alone."""
    return state.unionByName(seed.join(state.select(key), key, "left_anti"), allowMissingColumns=True)


def fleet_health(state: DataFrame, catalog: Catalog) -> DataFrame:
    """Per state row: active faults, lost links, is_healthy and the count of null signals."""
    faults, links = flag_lists(catalog, state.columns)
    nulls = " + ".join(f"CASE WHEN {q(s.name)} IS NULL THEN 1 ELSE 0 END" for s in catalog.signals)
    return (state.select("id", "timestamp", F.expr(faults).alias("active_faults"), F.expr(links).alias("lost_links"),
                         F.expr(f"CAST({nulls} AS INT)").alias("null_signals"))
            .withColumn("is_healthy", (F.size("active_faults") == 0) & (F.size("lost_links") == 0))
            .select("id", "timestamp", "active_faults", "lost_links", "is_healthy", "null_signals"))


def status_readout(state: DataFrame) -> DataFrame:
    """The uploader's status line per key, with one-decimal readings and a six-decimal position."""
    def one(c):
        return F.coalesce(fixed(F.col(c), 1), F.lit("0"))
    pos = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(),
                 F.concat(fixed(F.col("lat"), 6), F.lit(", "), fixed(F.col("lon"), 6)))
    out = state.select("id", one("speed").alias("speed_text"), one("soc").alias("soc_text"),
                       one("pack_voltage").alias("voltage_text"), pos.alias("position_text"))
    return out.withColumn("line", F.concat(F.lit("Speed: "), F.col("speed_text"), F.lit(" mph | SOC: "),
                                           F.col("soc_text"), F.lit("%")))


def csv_cells_sql(types: dict, names: list[str], decimals: int, column_decimals: dict[str, int]) -> list[str]:
    """SQL for the CSV text of each column; one that ``types`` lacks is empty."""
    cells = []
    for n in names:
        c, t = q(n), types.get(n)
        if t is None:
            cells.append("''")
        elif t == "boolean":
            cells.append(f"CASE WHEN {c} IS NULL THEN '' WHEN {c} THEN '1' ELSE '0' END")
        elif t in ("double", "float"):
            cells.append(csv_number_sql(f"CAST({c} AS DOUBLE)", column_decimals.get(n, decimals)))
        else:
            cells.append(f"coalesce(CAST({c} AS STRING), '')")
    return cells


def csv_lines(state: DataFrame, catalog: Catalog, decimals: int = 2,
              column_decimals: dict[str, int] | None = None) -> tuple[str, DataFrame]:
    """(header, DataFrame of id and line): id, timestamp and the signals in catalog order.

    Null cells are empty, flags print 1 or 0, whole numbers print bare and
    other numbers with ``decimals`` decimals rounded half up, or as many as
    ``column_decimals`` gives their column (a position needs six).
    """
    names = ["id", "timestamp"] + [s.name for s in catalog.signals]
    cells = csv_cells_sql(dict(state.dtypes), names, decimals, column_decimals or {})
    return ",".join(names), state.selectExpr("id", f"concat_ws(',', {', '.join(cells)}) AS line")


def json_docs(state: DataFrame, catalog: Catalog) -> DataFrame:
    """One JSON object per key; null, NaN and infinite values are left out."""
    types = dict(state.dtypes)
    fields = [F.col("id"), F.col("timestamp"), F.col("updated_at")]
    for s in catalog.signals:
        if s.name not in types:
            continue
        c = F.col(q(s.name))
        if types[s.name] in ("double", "float"):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        fields.append(c.alias(s.name))
    return state.select("id", F.to_json(F.struct(*fields), {"ignoreNullFields": "true", "timeZone": "UTC"}).alias("json"))
