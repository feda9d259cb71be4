WITH u AS (
  UNPIVOT (SELECT * EXCLUDE (received_at) FROM {accepted_frames})
  ON COLUMNS(* EXCLUDE (seq, source_id, "timestamp")) INTO NAME signal VALUE v)
SELECT u.seq, u.source_id, u."timestamp", u.signal, u.v AS value, c.nominal_min, c.nominal_max,
       CASE WHEN u.v < c.nominal_min THEN 'below' ELSE 'above' END AS side
FROM u JOIN signal_catalog c ON c.signal = u.signal
WHERE c.signal NOT IN ('tstamp_unix', 'lat', 'lon', 'elev') AND (u.v < c.nominal_min OR u.v > c.nominal_max)
