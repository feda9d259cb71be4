WITH d AS (
  SELECT seq, received_at, coalesce(source_id, 'latest') AS k, COLUMNS(* EXCLUDE (seq, received_at, source_id)),
         count(*) AS n
  FROM telemetry_frames GROUP BY ALL),
g AS (
  SELECT arg_min(seq, (received_at, seq)) AS kept_seq, count(*) AS copies, sum(n) AS deliveries,
         k, COLUMNS(* EXCLUDE (seq, received_at, n, k))
  FROM d GROUP BY ALL)
SELECT kept_seq, k AS source_id, "timestamp", copies, deliveries FROM g
