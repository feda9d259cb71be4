SELECT c.signal, c.ordinal, c.num_bytes, c.data_type, k.unit, c.nominal_min, c.nominal_max, k.category, k.subsystem,
       CASE c.data_type WHEN 'float' THEN 'DOUBLE' WHEN 'bool' THEN 'BOOLEAN' WHEN 'uint8' THEN 'SMALLINT'
            WHEN 'uint16' THEN 'INT' WHEN 'int32' THEN 'INT' ELSE 'BIGINT' END AS spark_type,
       k.class, c.signal NOT IN ('tstamp_unix', 'lat', 'lon', 'elev') AS has_range
FROM signal_catalog c JOIN {signal_classes} k ON k.signal = c.signal
