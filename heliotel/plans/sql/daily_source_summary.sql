SELECT coalesce(source_id, 'latest') AS source_id, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS event_date,
       count(*) AS "rows", min("timestamp") AS first_ts, max("timestamp") AS last_ts, max(speed) AS max_speed,
       avg(speed) AS avg_speed, min(soc) AS min_soc, max(soc) AS max_soc, avg(pack_power) AS avg_pack_power
FROM telemetry_history GROUP BY ALL
