WITH h AS (
  SELECT coalesce(source_id, 'latest') AS source_id, "timestamp" AS t, lat, lon,
         lag("timestamp") OVER w AS t0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM telemetry_history WHERE lat IS NOT NULL AND lon IS NOT NULL
  WINDOW w AS (PARTITION BY coalesce(source_id, 'latest') ORDER BY "timestamp", id))
SELECT source_id, CAST(make_timestamp(t0 * 1000) AS DATE) AS event_date,
       sum(2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin(radians(lat - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2))))) AS distance_m,
       count(*) AS pairs
FROM h WHERE t0 IS NOT NULL AND t - t0 <= 10000 GROUP BY ALL
