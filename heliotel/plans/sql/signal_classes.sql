-- Catalog signals with their class; name tests are case-sensitive, the first match wins.
SELECT signal, ordinal, nullif(unit, '') AS unit, nominal_min, nominal_max,
       CASE WHEN contains(group_path, ';') THEN split_part(group_path, ';', 1) ELSE group_path END AS category,
       CASE WHEN contains(group_path, ';') THEN substr(group_path, strpos(group_path, ';') + 1) END AS subsystem,
       CASE WHEN data_type = 'bool' AND (contains(signal, 'fault') OR contains(signal, 'failsafe')) THEN 'fault'
            WHEN data_type = 'bool' AND (contains(signal, 'heartbeat') OR contains(signal, 'enabled')
                                         OR contains(signal, 'contactor')) THEN 'link'
            WHEN data_type = 'bool' THEN 'flag'
            WHEN starts_with(signal, 'cell_group') AND ends_with(signal, '_voltage') THEN 'cell_voltage'
            WHEN unit = 'degC' OR contains(signal, 'temp') THEN 'temperature'
            ELSE 'numeric' END AS class
FROM signal_catalog
