-- Delivered frames (one per seq) with their non-empty reason lists, timestamp first, then catalog order.
WITH f AS (SELECT DISTINCT * FROM telemetry_frames),
u AS (UNPIVOT (SELECT * EXCLUDE (received_at, source_id, "timestamp") FROM f)
      ON COLUMNS(* EXCLUDE (seq)) INTO NAME signal VALUE v),
r AS (SELECT u.seq, c.ordinal, u.signal || ':' || CASE
             WHEN isnan(u.v) OR isinf(u.v) THEN 'not_finite'
             WHEN c.data_type = 'bool' AND u.v NOT IN (0, 1) THEN 'not_boolean'
             WHEN c.data_type NOT IN ('float', 'bool') AND u.v <> floor(u.v) THEN 'not_integer'
             WHEN c.data_type NOT IN ('float', 'bool') AND (
                  u.v < CASE c.data_type WHEN 'int32' THEN -2147483648 ELSE 0 END
               OR u.v > CASE c.data_type WHEN 'uint8' THEN 255 WHEN 'uint16' THEN 65535
                        WHEN 'int32' THEN 2147483647 WHEN 'uint32' THEN 4294967295
                        ELSE 9223372036854774784 END) THEN 'out_of_range' END AS reason
      FROM u JOIN signal_catalog c ON c.signal = u.signal),
t AS (SELECT seq, 0 AS ordinal, 'timestamp:missing' AS reason FROM f WHERE "timestamp" IS NULL),
a AS (SELECT seq, list(reason ORDER BY ordinal) AS reasons
      FROM (SELECT * FROM r WHERE reason IS NOT NULL UNION ALL SELECT * FROM t) GROUP BY seq)
SELECT f.seq, coalesce(f.source_id, 'latest') AS source_id, f."timestamp", f.received_at, a.reasons
FROM f JOIN a ON a.seq = f.seq
