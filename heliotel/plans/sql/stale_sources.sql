SELECT id, "timestamp", (SELECT max("timestamp") FROM telemetry_state) - "timestamp" AS age_ms
FROM telemetry_state WHERE "timestamp" < (SELECT max("timestamp") FROM telemetry_state) - 604800000
