WITH c AS (SELECT * FROM {signal_classes}),
u AS (UNPIVOT (SELECT id, CAST(COLUMNS(* EXCLUDE (id, "timestamp", updated_at)) AS DOUBLE) FROM telemetry_state)
      ON COLUMNS(* EXCLUDE (id)) INTO NAME signal VALUE v),
f AS (SELECT u.id,
             list(u.signal ORDER BY c.ordinal) FILTER (WHERE c.class = 'fault' AND u.v = 1) AS af,
             list(u.signal ORDER BY c.ordinal) FILTER (WHERE c.class = 'link' AND u.v = 0) AS ll,
             count(*) AS supplied
      FROM u JOIN c ON c.signal = u.signal GROUP BY u.id)
SELECT s.id, s."timestamp", coalesce(f.af, []::VARCHAR[]) AS active_faults, coalesce(f.ll, []::VARCHAR[]) AS lost_links,
       len(coalesce(f.af, []::VARCHAR[])) = 0 AND len(coalesce(f.ll, []::VARCHAR[])) = 0 AS is_healthy,
       CAST((SELECT count(*) FROM signal_catalog) - coalesce(f.supplied, 0) AS INT) AS null_signals
FROM telemetry_state s LEFT JOIN f ON f.id = s.id
