-- Every CSV data line with its file's key and arrival time and its reason list (empty when accepted).
WITH l AS (SELECT file_id, line_no, line FROM upload_lines
           WHERE line_no > 0 AND regexp_replace(line, '\r$', '') <> ''),
c AS (SELECT * FROM {csv_cells}),
e AS (SELECT file_id, line_no, resolved || ':' || problem AS reason, ordinal FROM c WHERE problem IS NOT NULL
      UNION ALL
      SELECT l.file_id, l.line_no, 'timestamp:missing', 0 FROM l
      WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.file_id = l.file_id AND c.line_no = l.line_no
                        AND c.resolved = 'timestamp' AND c.supplied)),
a AS (SELECT file_id, line_no, list(reason ORDER BY ordinal) AS reasons FROM e GROUP BY ALL)
SELECT l.file_id, l.line_no, coalesce(f.source_id, 'latest') AS source_id, f.received_at, l.line,
       coalesce(a.reasons, []::VARCHAR[]) AS reasons
FROM l LEFT JOIN a ON a.file_id = l.file_id AND a.line_no = l.line_no
LEFT JOIN upload_files f ON f.file_id = l.file_id
