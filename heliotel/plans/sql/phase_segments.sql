WITH p AS (
  SELECT source_id, seq, "timestamp",
         CASE WHEN mcc_state = 0 THEN 'idle' WHEN mcc_state = 3 THEN 'accelerate'
              WHEN mcc_state = 6 THEN 'cruise' WHEN mcc_state = 4 THEN 'decelerate' ELSE 'other' END AS phase
  FROM {accepted_frames} WHERE mcc_state IS NOT NULL),
s AS (
  SELECT *, CASE WHEN lag(phase) OVER w IS DISTINCT FROM phase THEN 1 ELSE 0 END AS st
  FROM p WINDOW w AS (PARTITION BY source_id ORDER BY "timestamp", seq)),
n AS (SELECT *, sum(st) OVER (PARTITION BY source_id ORDER BY "timestamp", seq) AS segment_no FROM s)
SELECT source_id, CAST(segment_no AS INT) AS segment_no, min(phase) AS phase, min("timestamp") AS start_ts,
       max("timestamp") AS end_ts, count(*) AS frames
FROM n GROUP BY source_id, segment_no
