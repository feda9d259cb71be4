SELECT 'telemetry_state' AS table_name, count(*) AS row_count, 168 AS column_count, max(updated_at) AS last_write,
       max("timestamp") AS last_event FROM telemetry_state
UNION ALL
SELECT 'telemetry_history', count(*), 13, max(created_at), max("timestamp") FROM telemetry_history
