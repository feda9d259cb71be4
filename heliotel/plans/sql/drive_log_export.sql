WITH a AS MATERIALIZED (SELECT * EXCLUDE (received_at) FROM {accepted_frames}),
c AS (SELECT seq, signal, v FROM a UNPIVOT INCLUDE NULLS (v FOR signal IN (COLUMNS(* EXCLUDE (seq, source_id, "timestamp"))))),
l AS (SELECT c.seq, string_agg(CASE
               WHEN v IS NULL THEN '' WHEN v = floor(v) THEN CAST(CAST(v AS BIGINT) AS VARCHAR)
               WHEN c.signal IN ('lat', 'lon') THEN format('{:.6f}', round(v, 6))
               WHEN c.signal LIKE 'cell_group%_voltage' THEN format('{:.3f}', round(v, 3))
               ELSE format('{:.2f}', round(v, 2) + 0) END, ',' ORDER BY g.ordinal) AS cells
      FROM c JOIN signal_catalog g ON g.signal = c.signal GROUP BY c.seq),
s AS (SELECT source_id, "timestamp" AS t, seq, CASE WHEN "timestamp" - lag("timestamp") OVER w <= 300000 THEN 0 ELSE 1 END AS st
      FROM a WINDOW w AS (PARTITION BY source_id ORDER BY "timestamp", seq)),
d AS (SELECT *, CAST(sum(st) OVER (PARTITION BY source_id ORDER BY t, seq) AS INT) AS drive_no FROM s)
SELECT d.source_id, d.drive_no, CAST(row_number() OVER (PARTITION BY d.source_id, d.drive_no ORDER BY t, d.seq) AS INT) AS line_no,
       t || ',' || l.cells AS line FROM d JOIN l ON l.seq = d.seq
UNION ALL
SELECT DISTINCT source_id, drive_no, 0, 'timestamp,' || (SELECT string_agg(signal, ',' ORDER BY ordinal) FROM signal_catalog) FROM d
