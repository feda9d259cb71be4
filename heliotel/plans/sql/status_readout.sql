SELECT id,
       coalesce(printf('%.1f', round(speed, 1) + 0.0), '0') AS speed_text,
       coalesce(printf('%.1f', round(soc, 1) + 0.0), '0') AS soc_text,
       coalesce(printf('%.1f', round(pack_voltage, 1) + 0.0), '0') AS voltage_text,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL
            THEN printf('%.6f', round(lat, 6) + 0.0) || ', ' || printf('%.6f', round(lon, 6) + 0.0) END AS position_text,
       'Speed: ' || coalesce(printf('%.1f', round(speed, 1) + 0.0), '0') || ' mph | SOC: '
         || coalesce(printf('%.1f', round(soc, 1) + 0.0), '0') || '%' AS line
FROM telemetry_state
