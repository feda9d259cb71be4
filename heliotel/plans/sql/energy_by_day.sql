WITH h AS (
  SELECT coalesce(source_id, 'latest') AS source_id, "timestamp" AS t, pack_power AS p,
         lag("timestamp") OVER w AS t0, lag(pack_power) OVER w AS p0
  FROM telemetry_history WHERE pack_power IS NOT NULL
  WINDOW w AS (PARTITION BY coalesce(source_id, 'latest') ORDER BY "timestamp", id))
SELECT source_id, CAST(make_timestamp(t0 * 1000) AS DATE) AS event_date,
       sum((p + p0) / 2 * ((t - t0) / 1000.0) / 3600) AS energy_wh, count(*) AS pairs
FROM h WHERE t0 IS NOT NULL AND t - t0 <= 10000 GROUP BY ALL
