WITH ok AS (SELECT file_id, line_no, source_id, received_at FROM {csv_lines_checked} WHERE len(reasons) = 0),
v AS (SELECT file_id, line_no,
             CAST(max(v) FILTER (WHERE resolved = 'timestamp') AS BIGINT) AS "timestamp",
             max(v) FILTER (WHERE resolved = 'speed') AS speed, max(v) FILTER (WHERE resolved = 'soc') AS soc,
             max(v) FILTER (WHERE resolved = 'pack_voltage') AS pack_voltage,
             max(v) FILTER (WHERE resolved = 'pack_current') AS pack_current,
             max(v) FILTER (WHERE resolved = 'pack_power') AS pack_power,
             max(v) FILTER (WHERE resolved = 'motor_power') AS motor_power,
             max(v) FILTER (WHERE resolved = 'lat') AS lat, max(v) FILTER (WHERE resolved = 'lon') AS lon,
             max(v) FILTER (WHERE resolved = 'elev') AS elev
      FROM {csv_cells} GROUP BY file_id, line_no)
SELECT (SELECT coalesce(max(id), 0) FROM telemetry_history)
         + row_number() OVER (ORDER BY ok.received_at, ok.file_id, ok.line_no) AS id,
       ok.file_id, ok.line_no, ok.source_id, v."timestamp", v.speed, v.soc, v.pack_voltage, v.pack_current, v.pack_power,
       v.motor_power, v.lat, v.lon, v.elev, CAST(make_timestamp(v."timestamp" * 1000) AS DATE) AS event_date
FROM ok JOIN v ON v.file_id = ok.file_id AND v.line_no = ok.line_no
