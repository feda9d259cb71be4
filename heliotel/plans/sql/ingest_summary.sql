WITH c AS (SELECT file_id, count(*) AS loaded, count(*) FILTER (WHERE len(reasons) = 0) AS accepted
           FROM {csv_lines_checked} GROUP BY file_id)
SELECT f.file_id, coalesce(f.source_id, 'latest') AS source_id, coalesce(c.loaded, 0) AS loaded,
       coalesce(c.accepted, 0) AS accepted, coalesce(c.loaded, 0) - coalesce(c.accepted, 0) AS failed
FROM upload_files f LEFT JOIN c ON c.file_id = f.file_id
