WITH a AS (SELECT * FROM {accepted_frames}),
c AS (SELECT * FROM {signal_classes}),
u AS (UNPIVOT (SELECT * EXCLUDE (received_at) FROM a)
      ON COLUMNS(* EXCLUDE (seq, source_id, "timestamp")) INTO NAME signal VALUE v),
f AS (SELECT u.seq,
             list(u.signal ORDER BY c.ordinal) FILTER (WHERE c.class = 'fault' AND u.v = 1) AS af,
             list(u.signal ORDER BY c.ordinal) FILTER (WHERE c.class = 'link' AND u.v = 0) AS ll
      FROM u JOIN c ON c.signal = u.signal GROUP BY u.seq)
SELECT a.seq, a.source_id, a."timestamp", coalesce(f.af, []::VARCHAR[]) AS active_faults,
       coalesce(f.ll, []::VARCHAR[]) AS lost_links,
       len(coalesce(f.af, []::VARCHAR[])) = 0 AND len(coalesce(f.ll, []::VARCHAR[])) = 0 AS is_healthy
FROM a LEFT JOIN f ON f.seq = a.seq
