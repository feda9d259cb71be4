SELECT (SELECT coalesce(max(id), 0) FROM telemetry_history) + row_number() OVER (ORDER BY received_at, seq) AS id,
       seq, source_id, "timestamp", speed, soc, pack_voltage, pack_current, pack_power, motor_power, lat, lon, elev,
       CAST(make_timestamp("timestamp" * 1000) AS DATE) AS event_date
FROM {accepted_frames}
