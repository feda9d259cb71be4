WITH e AS MATERIALIZED (SELECT * FROM {fault_episodes}),
a AS MATERIALIZED (SELECT source_id, "timestamp", seq, speed, soc, pack_current, pack_temp, motor_temp FROM {accepted_frames}),
r AS MATERIALIZED (SELECT DISTINCT source_id, signal, "timestamp" FROM {range_check}),
v AS (SELECT e.source_id, e.signal, e.start_ts,
             arg_max(speed, (a."timestamp", seq)) FILTER (WHERE speed IS NOT NULL) AS speed,
             arg_max(soc, (a."timestamp", seq)) FILTER (WHERE soc IS NOT NULL) AS soc,
             arg_max(pack_current, (a."timestamp", seq)) FILTER (WHERE pack_current IS NOT NULL) AS pack_current,
             arg_max(pack_temp, (a."timestamp", seq)) FILTER (WHERE pack_temp IS NOT NULL) AS pack_temp,
             arg_max(motor_temp, (a."timestamp", seq)) FILTER (WHERE motor_temp IS NOT NULL) AS motor_temp
      FROM e JOIN a ON a.source_id = e.source_id AND a."timestamp" BETWEEN e.start_ts - 60000 AND e.start_ts GROUP BY ALL),
o AS (SELECT e.source_id, e.signal, e.start_ts, list(c.signal ORDER BY c.ordinal) AS other_faults
      FROM e JOIN signal_catalog c ON c.signal <> e.signal
      WHERE EXISTS (SELECT 1 FROM e x WHERE x.source_id = e.source_id AND x.signal = c.signal AND e.start_ts BETWEEN x.start_ts AND x.end_ts)
      GROUP BY ALL),
w AS (SELECT source_id, signal, start_ts, list(warned ORDER BY ordinal) AS warnings
      FROM (SELECT DISTINCT e.source_id, e.signal, e.start_ts, r.signal AS warned, c.ordinal
            FROM e JOIN r ON r.source_id = e.source_id AND r.signal <> e.signal AND r."timestamp" >= e.start_ts - 600000 AND r."timestamp" < e.start_ts
            JOIN signal_catalog c ON c.signal = r.signal) GROUP BY ALL)
SELECT e.source_id, e.signal, e.start_ts, e.end_ts, v.speed, v.soc, v.pack_current, v.pack_temp, v.motor_temp,
       coalesce(o.other_faults, []::VARCHAR[]) AS other_faults, coalesce(w.warnings, []::VARCHAR[]) AS warnings
FROM e LEFT JOIN v ON (v.source_id, v.signal, v.start_ts) = (e.source_id, e.signal, e.start_ts)
LEFT JOIN o ON (o.source_id, o.signal, o.start_ts) = (e.source_id, e.signal, e.start_ts)
LEFT JOIN w ON (w.source_id, w.signal, w.start_ts) = (e.source_id, e.signal, e.start_ts)
