"""The signal catalog: one row per signal, the source of every frame schema.

A catalog table has the columns ``signal, ordinal, num_bytes, data_type, unit,
nominal_min, nominal_max, group_path``. ``catalog_load`` derives the typed
lookup table; :class:`Catalog` is its driver-side form, used to build the
per-signal column expressions of a plan. The catalog is schema, not data: it
has a fixed, small number of rows, so collecting it is bounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Catalog data types and the Spark SQL type each is stored as.
SPARK_TYPES = {
    "float": "DOUBLE",
    "bool": "BOOLEAN",
    "uint8": "SMALLINT",
    "uint16": "INT",
    "int32": "INT",
    "uint32": "BIGINT",
    "uint64": "BIGINT",
}

# Inclusive value range of each integer catalog type. uint64 holds epoch
# milliseconds and is stored as a signed 64-bit value, so it stops at 2^63-1.
INTEGER_RANGES = {
    "uint8": (0, 255),
    "uint16": (0, 65535),
    "int32": (-2147483648, 2147483647),
    "uint32": (0, 4294967295),
    "uint64": (0, 9223372036854775807),
}

# Signals whose [0, 0] nominal range means "no range" rather than "should be 0".
NO_RANGE_SIGNALS = ("tstamp_unix", "lat", "lon", "elev")

# The nine signals kept in the history table, in table order.
HISTORY_SIGNALS = ("speed", "soc", "pack_voltage", "pack_current", "pack_power",
                   "motor_power", "lat", "lon", "elev")

# Catalog size limit; a catalog is a schema and never grows with the data.
MAX_SIGNALS = 10_000

_SQL_TO_TYPE = {
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "SMALLINT": T.ShortType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
}


def _class_expr(name: Column, data_type: Column, unit: Column) -> Column:
    """Signal class; the name tests are case-sensitive and the first match wins."""
    return (
        F.when((data_type == "bool") & (name.contains("fault") | name.contains("failsafe")), "fault")
        .when((data_type == "bool") & (name.contains("heartbeat") | name.contains("enabled")
                                       | name.contains("contactor")), "link")
        .when(data_type == "bool", "flag")
        .when(name.startswith("cell_group") & name.endswith("_voltage"), "cell_voltage")
        .when((unit == "degC") | name.contains("temp"), "temperature")
        .otherwise("numeric")
    )


def catalog_load(catalog: DataFrame) -> DataFrame:
    """Typed lookup table of the catalog: category, subsystem, Spark type, class, has_range."""
    name, dtype = F.col("signal"), F.col("data_type")
    spark_type = F.element_at(F.create_map(*[x for kv in SPARK_TYPES.items() for x in map(F.lit, kv)]), dtype)
    split_at = F.instr(F.col("group_path"), ";")
    return catalog.select(
        "signal", "ordinal", "num_bytes", "data_type",
        F.when(F.col("unit") != "", F.col("unit")).alias("unit"),
        "nominal_min", "nominal_max",
        F.when(split_at > 0, F.substring_index("group_path", ";", 1)).otherwise(F.col("group_path")).alias("category"),
        F.when(split_at > 0, F.expr("substring(group_path, instr(group_path, ';') + 1)")).alias("subsystem"),
        spark_type.alias("spark_type"),
        _class_expr(name, dtype, F.col("unit")).alias("class"),
        (~name.isin(*NO_RANGE_SIGNALS)).alias("has_range"),
    )




def catalog_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog kept as one JSON object ``name -> [bytes, type, unit, min, max, "Cat;Sub"]``.

    Key order in the object is the catalog order.
    """
    raw = spark.read.text(path, wholetext=True)
    entries = raw.select(F.posexplode(F.from_json("value", "map<string,array<string>>")).alias("pos", "signal", "v"))
    return entries.select(
        "signal",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("v")[0].cast("int").alias("num_bytes"),
        F.col("v")[1].alias("data_type"),
        F.coalesce(F.col("v")[2], F.lit("")).alias("unit"),
        F.col("v")[3].cast("double").alias("nominal_min"),
        F.col("v")[4].cast("double").alias("nominal_max"),
        F.col("v")[5].alias("group_path"),
    )


@dataclass(frozen=True)
class Signal:
    name: str
    ordinal: int
    data_type: str
    unit: str | None
    nominal_min: float
    nominal_max: float
    category: str | None
    subsystem: str | None
    spark_type: str
    cls: str
    has_range: bool

    @property
    def is_flag(self) -> bool:
        return self.data_type == "bool"

    @property
    def is_integer(self) -> bool:
        return self.data_type in INTEGER_RANGES

    @property
    def type(self) -> T.DataType:
        return _SQL_TO_TYPE[self.spark_type]


class Catalog:
    """Driver-side catalog, in catalog order."""

    def __init__(self, signals: list[Signal]):
        self.signals = sorted(signals, key=lambda s: s.ordinal)
        self.by_name = {s.name: s for s in self.signals}
        self.by_lower = {}
        for s in self.signals:
            self.by_lower.setdefault(s.name.lower(), s.name)

    @classmethod
    def from_table(cls, catalog: DataFrame) -> "Catalog":
        rows = catalog_load(catalog).limit(MAX_SIGNALS + 1).collect()
        if len(rows) > MAX_SIGNALS:
            raise ValueError("catalog has more than %d signals" % MAX_SIGNALS)
        return cls([Signal(r["signal"], r["ordinal"], r["data_type"], r["unit"], r["nominal_min"],
                           r["nominal_max"], r["category"], r["subsystem"], r["spark_type"],
                           r["class"], r["has_range"]) for r in rows])

    @property
    def names(self) -> list[str]:
        return [s.name for s in self.signals]

    def of_class(self, cls: str) -> list[Signal]:
        return [s for s in self.signals if s.cls == cls]

    @property
    def faults(self) -> list[Signal]:
        return self.of_class("fault")

    @property
    def links(self) -> list[Signal]:
        return self.of_class("link")

    @property
    def cells(self) -> list[Signal]:
        """Cell-group voltages in numeric order of their group number."""
        cells = self.of_class("cell_voltage")
        return sorted(cells, key=lambda s: int("".join(ch for ch in s.name if ch.isdigit()) or 0))

    def resolve(self, header_name: str) -> str | None:
        """Catalog spelling of a header name matched ignoring case and padding."""
        return self.by_lower.get(header_name.strip().lower())

    def lookup_df(self, spark: SparkSession) -> DataFrame:
        """The typed lookup table as a small DataFrame built from this catalog."""
        schema = ("signal string, ordinal int, unit string, nominal_min double, nominal_max double, "
                  "category string, subsystem string, class string, has_range boolean")
        return spark.createDataFrame(
            [(s.name, s.ordinal, s.unit, s.nominal_min, s.nominal_max, s.category, s.subsystem,
              s.cls, s.has_range) for s in self.signals], schema)


def state_schema(catalog: Catalog) -> T.StructType:
    """Current-state table: key, event time, write time, then every signal typed."""
    fields = [T.StructField("id", T.StringType(), False),
              T.StructField("timestamp", T.LongType(), True),
              T.StructField("updated_at", T.TimestampType(), True)]
    fields += [T.StructField(s.name, s.type, True) for s in catalog.signals]
    return T.StructType(fields)


def history_schema() -> T.StructType:
    """History table as defined; ``event_date`` is its partition column."""
    fields = [T.StructField("id", T.LongType(), False),
              T.StructField("timestamp", T.LongType(), False),
              T.StructField("created_at", T.TimestampType(), True),
              T.StructField("source_id", T.StringType(), True)]
    fields += [T.StructField(n, T.DoubleType(), True) for n in HISTORY_SIGNALS]
    fields.append(T.StructField("event_date", T.DateType(), False))
    return T.StructType(fields)
