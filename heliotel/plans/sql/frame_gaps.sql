WITH t AS (SELECT DISTINCT source_id, "timestamp" FROM {accepted_frames}),
p AS (SELECT source_id, lag("timestamp") OVER (PARTITION BY source_id ORDER BY "timestamp") AS a, "timestamp" AS b FROM t)
SELECT source_id, a AS gap_start_ts, b AS gap_end_ts, b - a AS gap_ms FROM p WHERE b - a > 5000
