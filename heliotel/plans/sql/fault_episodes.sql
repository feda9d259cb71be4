WITH c AS (SELECT * FROM {signal_classes} WHERE class = 'fault'),
u AS (UNPIVOT (SELECT * EXCLUDE (received_at) FROM {accepted_frames})
      ON COLUMNS(* EXCLUDE (seq, source_id, "timestamp")) INTO NAME signal VALUE v),
f AS (SELECT u.* FROM u JOIN c ON c.signal = u.signal),
s AS (SELECT *, CASE WHEN lag(v) OVER w IS DISTINCT FROM v THEN 1 ELSE 0 END AS st
      FROM f WINDOW w AS (PARTITION BY source_id, signal ORDER BY "timestamp", seq)),
n AS (SELECT *, sum(st) OVER (PARTITION BY source_id, signal ORDER BY "timestamp", seq) AS run FROM s)
SELECT source_id, signal, min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS frames
FROM n WHERE v = 1 GROUP BY source_id, signal, run
