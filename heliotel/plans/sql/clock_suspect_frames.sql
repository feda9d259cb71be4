WITH f AS (
  SELECT DISTINCT seq, coalesce(source_id, 'latest') AS source_id, "timestamp", received_at,
         epoch_us(received_at) // 1000 AS received_ms
  FROM telemetry_frames WHERE "timestamp" IS NOT NULL)
SELECT seq, source_id, "timestamp", received_at, received_ms - "timestamp" AS skew_ms,
       CASE WHEN "timestamp" < received_ms - 604800000 THEN 'behind' ELSE 'ahead' END AS kind
FROM f WHERE "timestamp" < received_ms - 604800000 OR "timestamp" > received_ms + 60000
