SELECT seq, (SELECT coalesce(max(id), 0) FROM telemetry_history) + row_number() OVER (ORDER BY received_at, seq) AS id
FROM {accepted_frames}
