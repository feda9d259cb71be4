SELECT DISTINCT seq, CAST(1773662400000 AS BIGINT) AS "timestamp", "timestamp" AS event_timestamp FROM telemetry_frames
