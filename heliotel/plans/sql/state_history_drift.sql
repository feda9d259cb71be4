WITH h AS (SELECT coalesce(source_id, 'latest') AS id, max("timestamp") AS ht FROM telemetry_history GROUP BY 1)
SELECT s.id, s."timestamp" AS state_timestamp, h.ht AS history_timestamp, s."timestamp" - h.ht AS lag_ms,
       CASE WHEN h.ht IS NULL THEN 'no_history' WHEN s."timestamp" IS NULL THEN 'no_state_time'
            WHEN s."timestamp" > h.ht THEN 'state_ahead' WHEN s."timestamp" < h.ht THEN 'history_ahead'
            ELSE 'equal' END AS status
FROM telemetry_state s LEFT JOIN h ON h.id = s.id
