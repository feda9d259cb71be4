WITH r AS (SELECT seq, source_id, unnest(reasons) AS reason FROM {rejected_frames})
SELECT reason, count(DISTINCT seq) AS frames, count(DISTINCT source_id) AS sources FROM r GROUP BY reason
