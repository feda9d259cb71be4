WITH h AS (
  SELECT coalesce(source_id, 'latest') AS source_id, "timestamp" AS t, speed AS v, pack_power AS p,
         lag("timestamp") OVER w AS t0, lag(speed) OVER w AS v0, lag(pack_power) OVER w AS p0
  FROM telemetry_history WHERE speed IS NOT NULL AND pack_power IS NOT NULL
  WINDOW w AS (PARTITION BY coalesce(source_id, 'latest') ORDER BY "timestamp", id)),
s AS (SELECT source_id, CAST(floor((v + v0) / 2 / 5) * 5 AS INT) AS speed_from, count(*) AS pairs,
             sum((v + v0) / 2 * 0.44704 * ((t - t0) / 1000.0)) / 1000 AS km, sum((p + p0) / 2 * ((t - t0) / 1000.0) / 3600) AS energy_wh
      FROM h WHERE t0 IS NOT NULL AND t - t0 <= 10000 GROUP BY ALL)
SELECT *, CASE WHEN km <> 0 THEN energy_wh / km END AS wh_per_km FROM s
