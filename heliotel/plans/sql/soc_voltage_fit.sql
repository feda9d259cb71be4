WITH g AS (
  SELECT source_id, count(*) AS n, covar_pop(pack_voltage, soc) AS cxy, var_pop(soc) AS vx, var_pop(pack_voltage) AS vy,
         avg(soc) AS mx, avg(pack_voltage) AS my, min(soc) = max(soc) AS flat_x, min(pack_voltage) = max(pack_voltage) AS flat_y
  FROM {accepted_frames} WHERE soc IS NOT NULL AND pack_voltage IS NOT NULL GROUP BY source_id)
SELECT source_id, n,
       CASE WHEN n >= 2 AND NOT flat_x THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND NOT flat_x THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND NOT flat_x AND NOT flat_y THEN cxy * cxy / (vx * vy) END AS r2
FROM g
