"""Per-frame signal rules: ranges, health flags, cells, electrical residuals, phases.

All of them are row-local projections or generators over typed frames
(the output of :mod:`heliotel.operators.conform`), so they never shuffle.
The per-signal expressions come from the catalog and are written as SQL
text, so a plan over hundreds of signals is cheap to build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.functions.catalog import Catalog, Signal
from heliotel.operators.conform import q, sql_str

# Default drive phases by motor-controller state; any other state is 'other'.
DEFAULT_PHASES = {0: "idle", 3: "accelerate", 6: "cruise", 4: "decelerate"}

# Expected pack voltage from charge: empty pack voltage plus the span at full charge.
PACK_V_EMPTY = 77.5
PACK_V_SPAN = 35.65

META = ["seq", "source_id", "timestamp"]


def as_double(sig: Signal) -> str:
    """SQL reading of a typed signal as a double; flags are 1.0 or 0.0."""
    return f"CAST({q(sig.name)} AS DOUBLE)"


def range_check(typed: DataFrame, catalog: Catalog, overrides: dict | None = None) -> DataFrame:
    """One row per reading outside its inclusive nominal range: seq, source_id, timestamp,
    signal, value, nominal_min, nominal_max, side.

    Signals without a range are exempt and NULL is never a violation.
    ``overrides`` maps a signal name to a replacement ``(min, max)``.
    """
    overrides = overrides or {}
    arms = []
    for s in catalog.signals:
        if not s.has_range or s.name not in typed.columns:
            continue
        lo, hi = overrides.get(s.name, (s.nominal_min, s.nominal_max))
        v = as_double(s)
        mk = (lambda side: f"named_struct('signal', {sql_str(s.name)}, 'value', {v}, "
                           f"'nominal_min', {float(lo)!r}D, 'nominal_max', {float(hi)!r}D, 'side', '{side}')")
        arms.append(f"CASE WHEN {v} < {float(lo)!r}D THEN {mk('below')} "
                    f"WHEN {v} > {float(hi)!r}D THEN {mk('above')} END")
    gen = F.expr(f"inline(array_compact(array({', '.join(arms)})))")
    return typed.select(*META, gen)


def flag_lists(catalog: Catalog, columns) -> tuple[str, str]:
    """SQL for the active-fault and lost-link name lists, in catalog order."""
    faults = [f"CASE WHEN {q(s.name)} THEN {sql_str(s.name)} END" for s in catalog.faults if s.name in columns]
    links = [f"CASE WHEN NOT {q(s.name)} THEN {sql_str(s.name)} END" for s in catalog.links if s.name in columns]
    def arr(parts):
        return f"array_compact(array({', '.join(parts)}))" if parts else "CAST(array() AS ARRAY<STRING>)"
    return arr(faults), arr(links)


def health_flags(typed: DataFrame, catalog: Catalog, key_cols=META) -> DataFrame:
    """Per frame: active_faults, lost_links and is_healthy. A null flag is neither."""
    faults, links = flag_lists(catalog, typed.columns)
    return (typed.select(*key_cols, F.expr(faults).alias("active_faults"), F.expr(links).alias("lost_links"))
            .withColumn("is_healthy", (F.size("active_faults") == 0) & (F.size("lost_links") == 0)))


def fill_nominal(typed: DataFrame, catalog: Catalog) -> DataFrame:
    """Fill missing readings where a default is certain: fault flags false, link flags true,
    other flags their nominal minimum, and numerics with a one-point range that value.
    Signals without a range keep their nulls.
    """
    cols = []
    for c in typed.columns:
        s = catalog.by_name.get(c)
        if s is None or not s.has_range:
            cols.append(F.col(q(c)) if c in catalog.by_name else F.col(c))
            continue
        if s.cls == "fault":
            default = "false"
        elif s.cls == "link":
            default = "true"
        elif s.is_flag:
            default = "true" if s.nominal_min >= 1 else "false"
        elif s.nominal_min == s.nominal_max:
            default = f"CAST({float(s.nominal_min)!r}D AS {s.spark_type})"
        else:
            cols.append(F.col(q(c)))
            continue
        cols.append(F.expr(f"coalesce({q(c)}, {default}) AS {q(c)}"))
    return typed.select(*cols)


def cell_groups(typed: DataFrame, catalog: Catalog) -> DataFrame:
    """Per frame with any cell value: cells (in group order), n_cells, cell_min, cell_max, cell_spread."""
    cells = ", ".join(q(s.name) if s.name in typed.columns else "CAST(NULL AS DOUBLE)" for s in catalog.cells)
    out = typed.select(*META, F.expr(f"array({cells})").alias("cells"))
    out = out.select(*META, "cells",
                     F.size(F.array_compact("cells")).cast("int").alias("n_cells"),
                     F.array_min("cells").alias("cell_min"), F.array_max("cells").alias("cell_max"))
    return (out.filter(F.col("n_cells") > 0)
            .withColumn("cell_spread", F.col("cell_max") - F.col("cell_min")))


def derive_electrical(typed: DataFrame, bus_v: float = 105.0) -> DataFrame:
    """Expected pack voltage from charge and expected solar power from MPPT current, with residuals."""
    exp_v = F.lit(PACK_V_EMPTY) + F.col("soc") / F.lit(100.0) * F.lit(PACK_V_SPAN)
    exp_p = F.col("mppt_current_out") * F.lit(float(bus_v))
    return typed.select(*META, exp_v.alias("expected_pack_voltage"),
                        (F.col("pack_voltage") - exp_v).alias("voltage_residual"),
                        exp_p.alias("expected_solar_power"),
                        (F.col("mppt_power_out") - exp_p).alias("solar_residual"))


def electrical_alerts(electrical: DataFrame, voltage_limit: float = 5.0, solar_limit: float = 10.0) -> DataFrame:
    """Frames whose voltage or solar residual exceeds its limit, one row per frame and kind."""
    gen = F.expr(
        "inline(array_compact(array("
        f"CASE WHEN abs(voltage_residual) > {float(voltage_limit)!r}D "
        "THEN named_struct('kind', 'voltage', 'residual', voltage_residual) END, "
        f"CASE WHEN abs(solar_residual) > {float(solar_limit)!r}D "
        "THEN named_struct('kind', 'solar', 'residual', solar_residual) END)))")
    out = electrical.select("seq", "source_id", "timestamp", gen)
    return out.select("seq", "kind", "source_id", "timestamp", "residual")


def phase_expr(state_col: str = "mcc_state", mapping: dict | None = None):
    """Drive phase of a motor-controller state; other states 'other', null stays null."""
    mapping = DEFAULT_PHASES if mapping is None else mapping
    c = F.col(state_col)
    e = F.when(c.isNull(), F.lit(None).cast("string"))
    for k, v in mapping.items():
        e = e.when(c == F.lit(k), F.lit(v))
    return e.otherwise(F.lit("other"))


def phase_label(typed: DataFrame, mapping: dict | None = None) -> DataFrame:
    return typed.select(*META, "mcc_state", phase_expr("mcc_state", mapping).alias("phase"))


def signals_long(typed: DataFrame, catalog: Catalog, lookup: DataFrame) -> DataFrame:
    """One row per non-null reading with the signal's unit, category, subsystem and class.

    ``lookup`` is the catalog lookup table; it has a fixed, small size, so it
    is broadcast.
    """
    names = [s.name for s in catalog.signals if s.name in typed.columns]
    wide = typed.select(*META, *[F.expr(f"{as_double(catalog.by_name[n])} AS {q(n)}") for n in names])
    long = wide.unpivot(META, names, "signal", "value").filter(F.col("value").isNotNull())
    ann = F.broadcast(lookup.select("signal", "unit", "category", "subsystem", "class"))
    return long.join(ann, "signal").select(*META, "signal", "value", "unit", "category", "subsystem", "class")
