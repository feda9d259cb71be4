WITH u AS (UNPIVOT (SELECT * EXCLUDE (received_at) FROM {accepted_frames})
           ON COLUMNS(* EXCLUDE (seq, source_id, "timestamp")) INTO NAME signal VALUE v)
SELECT signal, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS event_date, count(*) AS readings,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value, count(DISTINCT source_id) AS sources
FROM u GROUP BY ALL
