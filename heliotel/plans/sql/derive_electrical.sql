SELECT seq, source_id, "timestamp",
       77.5 + soc / 100 * 35.65 AS expected_pack_voltage,
       pack_voltage - (77.5 + soc / 100 * 35.65) AS voltage_residual,
       mppt_current_out * 105 AS expected_solar_power,
       mppt_power_out - mppt_current_out * 105 AS solar_residual
FROM {accepted_frames}
