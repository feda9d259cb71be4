-- Accepted feed frames: a timestamp and every supplied cell fitting its catalog type; one row per seq.
SELECT DISTINCT * REPLACE (coalesce(source_id, 'latest') AS source_id)
FROM telemetry_frames
WHERE "timestamp" IS NOT NULL
  AND seq NOT IN (
    SELECT u.seq
    FROM (UNPIVOT (SELECT * EXCLUDE (received_at, source_id, "timestamp") FROM telemetry_frames)
          ON COLUMNS(* EXCLUDE (seq)) INTO NAME signal VALUE v) u
    JOIN signal_catalog c ON c.signal = u.signal
    WHERE isnan(u.v) OR isinf(u.v)
       OR (c.data_type = 'bool' AND u.v NOT IN (0, 1))
       OR (c.data_type NOT IN ('float', 'bool') AND (
             u.v <> floor(u.v)
          OR u.v < CASE c.data_type WHEN 'int32' THEN -2147483648 ELSE 0 END
          OR u.v > CASE c.data_type WHEN 'uint8' THEN 255 WHEN 'uint16' THEN 65535
                   WHEN 'int32' THEN 2147483647 WHEN 'uint32' THEN 4294967295
                   ELSE 9223372036854774784 END)))
