WITH h AS (SELECT coalesce(source_id, 'latest') AS k, * EXCLUDE (source_id) FROM telemetry_history),
s AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w > 300000
                     THEN 1 ELSE 0 END AS st
      FROM h WINDOW w AS (PARTITION BY k ORDER BY "timestamp", id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY k ORDER BY "timestamp", id) AS drive_no FROM s)
SELECT k AS source_id, CAST(drive_no AS INT) AS drive_no, min("timestamp") AS start_ts, max("timestamp") AS end_ts,
       count(*) AS "rows", arg_min(soc, ("timestamp", id)) FILTER (WHERE soc IS NOT NULL) AS soc_start,
       arg_max(soc, ("timestamp", id)) FILTER (WHERE soc IS NOT NULL) AS soc_end, max(speed) AS max_speed
FROM n GROUP BY k, drive_no
