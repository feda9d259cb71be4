SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INT) AS position, id, "timestamp", created_at,
       source_id, speed, soc, pack_voltage, pack_current, pack_power, motor_power, lat, lon, elev
FROM telemetry_history WHERE "timestamp" >= 1769904000000 AND "timestamp" < 1770508800000
ORDER BY "timestamp" DESC, id DESC LIMIT 1000
