WITH e AS (
  SELECT seq, source_id, "timestamp",
         pack_voltage - (77.5 + soc / 100 * 35.65) AS vr,
         mppt_power_out - mppt_current_out * 105 AS sr
  FROM {accepted_frames})
SELECT seq, 'voltage' AS kind, source_id, "timestamp", vr AS residual FROM e WHERE abs(vr) > 5
UNION ALL
SELECT seq, 'solar' AS kind, source_id, "timestamp", sr AS residual FROM e WHERE abs(sr) > 10
