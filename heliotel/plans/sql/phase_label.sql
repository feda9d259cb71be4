SELECT seq, source_id, "timestamp", CAST(mcc_state AS SMALLINT) AS mcc_state,
       CASE WHEN mcc_state IS NULL THEN NULL WHEN mcc_state = 0 THEN 'idle' WHEN mcc_state = 3 THEN 'accelerate'
            WHEN mcc_state = 6 THEN 'cruise' WHEN mcc_state = 4 THEN 'decelerate' ELSE 'other' END AS phase
FROM {accepted_frames}
