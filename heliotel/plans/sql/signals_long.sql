WITH a AS (SELECT * FROM {accepted_frames}),
c AS (SELECT * FROM {signal_classes}),
u AS (UNPIVOT (SELECT * EXCLUDE (received_at) FROM a)
      ON COLUMNS(* EXCLUDE (seq, source_id, "timestamp")) INTO NAME signal VALUE v)
SELECT u.seq, u.source_id, u."timestamp", u.signal, u.v AS value, c.unit, c.category, c.subsystem, c.class
FROM u JOIN c ON c.signal = u.signal
