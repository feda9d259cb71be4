SELECT source_id, CAST(lap_count AS INT) AS lap_count, count(*) AS frames, min("timestamp") AS first_ts,
       max("timestamp") AS last_ts, CAST(max(lap_duration) AS BIGINT) AS max_lap_duration_ms, avg(speed) AS avg_speed
FROM {accepted_frames} WHERE lap_count IS NOT NULL GROUP BY ALL
