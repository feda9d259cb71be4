WITH p AS (
  SELECT source_id, seq, "timestamp",
         CASE WHEN mcc_state = 0 THEN 'idle' WHEN mcc_state = 3 THEN 'accelerate'
              WHEN mcc_state = 6 THEN 'cruise' WHEN mcc_state = 4 THEN 'decelerate' ELSE 'other' END AS phase
  FROM {accepted_frames} WHERE mcc_state IS NOT NULL),
s AS (SELECT *, lag(phase) OVER (PARTITION BY source_id ORDER BY "timestamp", seq) AS prev FROM p)
SELECT source_id, prev AS from_phase, phase AS to_phase, count(*) AS transitions
FROM s WHERE prev IS NOT NULL AND prev <> phase GROUP BY ALL
