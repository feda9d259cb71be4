WITH u AS (
  SELECT file_id, line_no, CAST(max(v) FILTER (WHERE resolved = 'timestamp') AS BIGINT) AS t,
         max(v) FILTER (WHERE resolved = 'speed') AS speed, max(v) FILTER (WHERE resolved = 'soc') AS soc,
         max(v) FILTER (WHERE resolved = 'pack_voltage') AS pack_voltage, max(v) FILTER (WHERE resolved = 'pack_current') AS pack_current,
         max(v) FILTER (WHERE resolved = 'pack_power') AS pack_power, max(v) FILTER (WHERE resolved = 'motor_power') AS motor_power,
         max(v) FILTER (WHERE resolved = 'lat') AS lat, max(v) FILTER (WHERE resolved = 'lon') AS lon, max(v) FILTER (WHERE resolved = 'elev') AS elev
  FROM {csv_cells} GROUP BY file_id, line_no),
a AS (
  SELECT 'history' AS origin, 0 AS r, coalesce(source_id, 'latest') AS k, "timestamp" AS t, epoch_us(created_at) AS arrived, id AS i, 0 AS j,
         speed, soc, pack_voltage, pack_current, pack_power, motor_power, lat, lon, elev FROM telemetry_history
  UNION ALL
  SELECT 'feed', 1, source_id, "timestamp", epoch_us(received_at), seq, 0,
         speed, soc, pack_voltage, pack_current, pack_power, motor_power, lat, lon, elev FROM {accepted_frames}
  UNION ALL
  SELECT 'upload', 2, l.source_id, u.t, coalesce(epoch_us(l.received_at), -10000000000000000), u.file_id, u.line_no,
         speed, soc, pack_voltage, pack_current, pack_power, motor_power, lat, lon, elev
  FROM {csv_lines_checked} l JOIN u ON u.file_id = l.file_id AND u.line_no = l.line_no WHERE len(l.reasons) = 0),
o AS (SELECT lower(regexp_replace(k, '^\s+|\s+$', '', 'g')) AS source_id, t, origin, (arrived, r, i, j) AS came, * EXCLUDE (k, t, origin) FROM a WHERE t >= 946684800000)
SELECT source_id, t AS "timestamp", CAST(make_timestamp(t * 1000) AS DATE) AS event_date,
       arg_max(speed, came) FILTER (WHERE speed IS NOT NULL) AS speed, arg_max(soc, came) FILTER (WHERE soc IS NOT NULL) AS soc,
       arg_max(pack_voltage, came) FILTER (WHERE pack_voltage IS NOT NULL) AS pack_voltage,
       arg_max(pack_current, came) FILTER (WHERE pack_current IS NOT NULL) AS pack_current,
       arg_max(pack_power, came) FILTER (WHERE pack_power IS NOT NULL) AS pack_power,
       arg_max(motor_power, came) FILTER (WHERE motor_power IS NOT NULL) AS motor_power,
       arg_max(lat, came) FILTER (WHERE lat IS NOT NULL) AS lat, arg_max(lon, came) FILTER (WHERE lon IS NOT NULL) AS lon,
       arg_max(elev, came) FILTER (WHERE elev IS NOT NULL) AS elev, list(DISTINCT origin ORDER BY origin) AS origins, count(*) AS merged
FROM o GROUP BY source_id, t
