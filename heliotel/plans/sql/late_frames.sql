WITH a AS (
  SELECT seq, source_id, "timestamp", received_at,
         max("timestamp") OVER (PARTITION BY source_id ORDER BY received_at, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
  FROM {accepted_frames})
SELECT seq, source_id, "timestamp", received_at, max_prior_ts, max_prior_ts - "timestamp" AS lateness_ms
FROM a WHERE max_prior_ts > "timestamp"
