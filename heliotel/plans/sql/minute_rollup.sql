SELECT coalesce(source_id, 'latest') AS source_id, "timestamp" - ("timestamp" % 60000 + 60000) % 60000 AS minute_start,
       count(*) AS "rows", avg(speed) AS avg_speed, max(speed) AS max_speed,
       arg_max(soc, ("timestamp", id)) FILTER (WHERE soc IS NOT NULL) AS last_soc, avg(pack_power) AS avg_pack_power
FROM telemetry_history GROUP BY ALL
