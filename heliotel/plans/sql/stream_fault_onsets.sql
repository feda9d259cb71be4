WITH c AS (SELECT * FROM {signal_classes} WHERE class = 'fault'),
u AS (UNPIVOT (SELECT * FROM {accepted_frames})
      ON COLUMNS(* EXCLUDE (seq, source_id, "timestamp", received_at)) INTO NAME signal VALUE v),
f AS (SELECT u.*, lag(u.v) OVER (PARTITION BY u.source_id, u.signal ORDER BY u.received_at, u.seq) AS prev
      FROM u JOIN c ON c.signal = u.signal)
SELECT seq, signal, source_id, "timestamp" FROM f WHERE v = 1 AND (prev IS NULL OR prev = 0)
