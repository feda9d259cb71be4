SELECT DISTINCT seq, coalesce(source_id, 'latest') AS id, TIMESTAMP '2026-03-16 12:00:00' AS updated_at
FROM telemetry_frames
