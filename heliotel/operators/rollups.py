"""Grouped summaries over typed frames and readings.

Every summary is a ``groupBy`` whose partial aggregation runs map-side, so a
hot key is combined before the shuffle. Per-signal statistics unpivot inside
the scan task and combine per group before shuffling, so the 165-fold long
form never crosses the network row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliotel.functions.catalog import Catalog
from heliotel.operators.conform import q, sql_str
from heliotel.operators.signals import as_double
from heliotel.sources.tables import event_date


def violation_summary(violations: DataFrame) -> DataFrame:
    """Per key and signal: violations, counts by side, extreme values, first and last times."""
    return (violations.groupBy("source_id", "signal")
            .agg(F.count("*").alias("violations"),
                 F.count_if(F.col("side") == "below").alias("below"),
                 F.count_if(F.col("side") == "above").alias("above"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))


def signal_coverage(typed: DataFrame, catalog: Catalog) -> DataFrame:
    """Per key and signal: accepted frames, frames supplying the signal, and their ratio."""
    names = [s.name for s in catalog.signals]
    per_key = typed.groupBy("source_id").agg(
        F.count("*").alias("frames"),
        *[F.count(F.col(q(n)) if n in typed.columns else F.lit(None)).alias(n) for n in names])
    long = per_key.unpivot(["source_id", "frames"], names, "signal", "supplied")
    return long.select("source_id", "signal", "frames", F.col("supplied").cast("long").alias("supplied"),
                       (F.col("supplied") / F.col("frames")).alias("coverage"))


def signal_daily_stats(typed: DataFrame, catalog: Catalog) -> DataFrame:
    """Per signal and UTC day: readings, min, max, mean and distinct reporting keys.

    Readings are unpivoted inside the scan task and combined map-side per
    (signal, day, key) before the shuffle, so the long form is never shuffled
    row by row; distinct keys are then counted from those partial rows.
    """
    names = [s.name for s in catalog.signals if s.name in typed.columns]
    gen = F.expr("inline(array(" + ", ".join(
        f"named_struct('signal', {_str(n)}, 'v', {as_double(catalog.by_name[n])})" for n in names) + "))")
    long = (typed.select("source_id", event_date(F.col("timestamp")).alias("event_date"), gen)
            .filter(F.col("v").isNotNull()))
    per = long.groupBy("signal", "event_date", "source_id").agg(
        F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("v").alias("s"))
    return (per.groupBy("signal", "event_date")
            .agg(F.sum("n").alias("readings"), F.min("lo").alias("min_value"), F.max("hi").alias("max_value"),
                 (F.sum("s") / F.sum("n")).alias("avg_value"), F.count("*").alias("sources")))


def _str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lap_summary(typed: DataFrame) -> DataFrame:
    """Per key and lap counter value: frames, time span, longest lap duration, mean speed."""
    return (typed.filter(F.col("lap_count").isNotNull())
            .groupBy("source_id", "lap_count")
            .agg(F.count("*").alias("frames"), F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"),
                 F.max("lap_duration").cast("long").alias("max_lap_duration_ms"),
                 F.avg("speed").alias("avg_speed")))


def phase_time_share(phases: DataFrame) -> DataFrame:
    """Per key and phase: frames and their share of the key's phased frames."""
    counts = phases.filter(F.col("phase").isNotNull()).groupBy("source_id", "phase").agg(F.count("*").alias("frames"))
    total = F.sum("frames").over(Window.partitionBy("source_id"))
    return counts.withColumn("share", F.col("frames") / total)


def cell_imbalance_report(cells: DataFrame, limit: float = 0.1) -> DataFrame:
    """Per key: checked frames (two or more cells), imbalanced frames (spread above
    ``limit``), the largest spread and the cell most often holding the minimum
    of an imbalanced frame (lowest number on ties)."""
    checked = cells.filter(F.col("n_cells") >= 2).withColumn("imb", F.col("cell_spread") > F.lit(limit))
    summary = checked.groupBy("source_id").agg(
        F.count("*").alias("checked"), F.count_if("imb").alias("imbalanced"),
        F.max("cell_spread").alias("max_spread"))
    lows = (checked.filter("imb").select("source_id", "cell_min", F.posexplode("cells").alias("pos", "v"))
            .filter(F.col("v") == F.col("cell_min"))
            .groupBy("source_id", "pos").agg(F.count("*").alias("n")))
    weakest = lows.groupBy("source_id").agg(
        F.max_by("pos", F.struct(F.col("n"), -F.col("pos"))).alias("pos"))
    return (summary.join(weakest, "source_id", "left")
            .select("source_id", "checked", "imbalanced", "max_spread",
                    (F.col("pos") + 1).cast("int").alias("weakest_cell")))


def soc_voltage_fit(typed: DataFrame) -> DataFrame:
    """Per key: least-squares line pack_voltage = intercept + slope * soc, and r2."""
    pts = typed.filter(F.col("soc").isNotNull() & F.col("pack_voltage").isNotNull())
    x, y = F.col("soc"), F.col("pack_voltage")
    g = pts.groupBy("source_id").agg(
        F.count("*").alias("n"), F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        (F.min(x) == F.max(x)).alias("flat_x"), (F.min(y) == F.max(y)).alias("flat_y"))
    fit = (F.col("n") >= 2) & ~F.col("flat_x")
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    r2 = F.when(fit & ~F.col("flat_y"), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return g.select("source_id", "n", slope.alias("slope"),
                    F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2"))


def approx_quantiles(typed: DataFrame, value: str = "speed", accuracy: int = 10_000) -> DataFrame:
    """Per key: exact count and approximate 50th, 90th and 99th percentiles.

    The rank error is at most n / ``accuracy``.
    """
    pts = typed.filter(F.col(value).isNotNull())
    g = pts.groupBy("source_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy).alias("p"))
    return g.select("source_id", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                    F.col("p")[2].alias("p99"))


#: Size of a quantile sketch: ranks are off by less than 0.001 of the readings with 99 % certainty.
SKETCH_K = 4096


def range_review(typed: DataFrame, catalog: Catalog, lookup: DataFrame, tail: float = 0.005, key: str = "source_id") -> DataFrame:
    """Per signal with a nominal range: how often and in how many cars readings leave it, and the range that
    holds all but ``tail`` of the readings at either end.

    One quantile sketch per signal and task meets in the shuffle, and one row of counts per key, but no readings.
    """
    ranged = [s for s in catalog.signals if s.has_range]
    held = [s for s in ranged if s.name in typed.columns]
    value = {s.name: f"CAST({q(s.name)} AS DOUBLE)" for s in held}
    outside = {s.name: f"({value[s.name]} < {float(s.nominal_min)!r}D OR {value[s.name]} > {float(s.nominal_max)!r}D)" for s in held}
    cars = typed.groupBy(key).agg(*[F.expr(e) for k, s in enumerate(held) for e in (
        f"count({q(s.name)}) AS n{k}", f"count_if({outside[s.name]}) AS o{k}")])
    counts = cars.agg(*[F.expr(e) for k in range(len(held)) for e in (f"sum(n{k}) AS n{k}", f"sum(o{k}) AS o{k}", f"count_if(o{k} > 0) AS c{k}")])
    rows = ", ".join(f"named_struct('signal', {sql_str(s.name)}, 'readings', n{k}, 'outside', o{k}, 'sources', c{k})" for k, s in enumerate(held))
    sketches = typed.agg(*[F.expr(f"kll_sketch_agg_double({value[s.name]}, {SKETCH_K}) AS s{k}") for k, s in enumerate(held)])
    sketched = ", ".join(f"named_struct('signal', {sql_str(s.name)}, 'sketch', s{k})" for k, s in enumerate(held))
    of = (lookup.filter("has_range").select("signal", "nominal_min", "nominal_max")
          .join(counts.selectExpr(f"inline(array({rows}))"), "signal", "left").join(sketches.selectExpr(f"inline(array({sketched}))"), "signal", "left"))
    usual = [F.expr(f"CASE WHEN readings > 0 THEN kll_sketch_get_quantile_double(sketch, {p!r}D) END").alias(name)
             for p, name in ((tail, "usual_min"), (1 - tail, "usual_max"))]
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("readings", "outside", "sources")}
    share = F.when(F.col("readings") > 0, F.col("outside") / F.col("readings"))
    return of.select("signal", "nominal_min", "nominal_max", n["readings"].alias("readings"), n["outside"].alias("outside"),
                     share.alias("outside_share"), n["sources"].alias("sources"), *usual)
