WITH u AS (
  UNPIVOT (SELECT * EXCLUDE (received_at) FROM {accepted_frames})
  ON COLUMNS(* EXCLUDE (seq, source_id, "timestamp")) INTO NAME signal VALUE v),
r AS (
  SELECT u.source_id, u."timestamp", u.signal, u.v, u.v < c.nominal_min AS below
  FROM u JOIN signal_catalog c ON c.signal = u.signal
  WHERE c.signal NOT IN ('tstamp_unix', 'lat', 'lon', 'elev') AND (u.v < c.nominal_min OR u.v > c.nominal_max))
SELECT source_id, signal, count(*) AS violations, count(*) FILTER (WHERE below) AS below,
       count(*) FILTER (WHERE NOT below) AS above, min(v) AS min_value, max(v) AS max_value,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM r GROUP BY ALL
