WITH g AS (
  SELECT min(id) AS kept, list(id) AS ids, count(*) AS n
  FROM telemetry_history
  GROUP BY source_id, "timestamp", speed, soc, pack_voltage, pack_current, pack_power, motor_power, lat, lon, elev
  HAVING count(*) >= 2)
SELECT kept AS kept_id, list_sort(list_filter(ids, lambda x: x <> kept)) AS duplicate_ids, CAST(n AS INT) AS copies
FROM g
