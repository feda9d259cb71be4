SELECT CAST(make_timestamp("timestamp" * 1000) AS DATE) AS event_date, count(*) AS "rows",
       count(DISTINCT coalesce(source_id, 'latest')) AS active_sources
FROM telemetry_history GROUP BY ALL
