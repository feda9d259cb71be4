"""heliotel: telemetry processing for solar-car fleets on Apache Spark.

Frames (one wide reading per instant) arrive from CSV drive logs or a live
feed. The library checks them against a signal catalog, quarantines rows that
cannot be stored, appends accepted rows to an append-only history table, keeps
a current-state table per car, and reports ranges, faults, drive phases and
daily rollups. Everything is expressed with DataFrames and Structured
Streaming so Catalyst plans the work and the cluster scales it.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
