WITH a AS (SELECT * FROM {accepted_frames}),
k AS (SELECT source_id, count(*) AS frames FROM a GROUP BY source_id),
u AS (UNPIVOT (SELECT * EXCLUDE (received_at, "timestamp") FROM a)
      ON COLUMNS(* EXCLUDE (seq, source_id)) INTO NAME signal VALUE v),
s AS (SELECT source_id, signal, count(*) AS supplied FROM u GROUP BY ALL)
SELECT k.source_id, c.signal, k.frames, coalesce(s.supplied, 0) AS supplied,
       coalesce(s.supplied, 0) / k.frames AS coverage
FROM k CROSS JOIN signal_catalog c LEFT JOIN s ON s.source_id = k.source_id AND s.signal = c.signal
