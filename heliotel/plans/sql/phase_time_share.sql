WITH p AS (
  SELECT source_id,
         CASE WHEN mcc_state = 0 THEN 'idle' WHEN mcc_state = 3 THEN 'accelerate'
              WHEN mcc_state = 6 THEN 'cruise' WHEN mcc_state = 4 THEN 'decelerate' ELSE 'other' END AS phase
  FROM {accepted_frames} WHERE mcc_state IS NOT NULL),
c AS (SELECT source_id, phase, count(*) AS frames FROM p GROUP BY ALL)
SELECT source_id, phase, frames, frames / sum(frames) OVER (PARTITION BY source_id) AS share FROM c
