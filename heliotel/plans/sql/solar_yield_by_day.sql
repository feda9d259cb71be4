WITH p AS (
  SELECT source_id, "timestamp" AS t, mppt_power_out AS p,
         lag("timestamp") OVER w AS t0, lag(mppt_power_out) OVER w AS p0
  FROM {accepted_frames} WHERE mppt_power_out IS NOT NULL
  WINDOW w AS (PARTITION BY source_id ORDER BY "timestamp", seq))
SELECT source_id, CAST(make_timestamp(t0 * 1000) AS DATE) AS event_date,
       sum((p + p0) / 2 * ((t - t0) / 1000.0) / 3600) AS solar_wh, count(*) AS pairs
FROM p WHERE t0 IS NOT NULL AND t - t0 <= 10000 GROUP BY ALL
