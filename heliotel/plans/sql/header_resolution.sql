WITH h AS (SELECT file_id, string_split(regexp_replace(line, '\r$', ''), ',') AS names FROM upload_lines WHERE line_no = 0),
e AS (SELECT file_id, i AS column_pos,
             regexp_replace(names[i], '^\s+|\s+$', '', 'g') AS header_name FROM h, range(1, len(names) + 1) r(i)),
r AS (SELECT e.*, CASE WHEN lower(e.header_name) = 'timestamp' THEN 'timestamp' ELSE c.signal END AS resolved
      FROM e LEFT JOIN signal_catalog c ON lower(c.signal) = lower(e.header_name))
SELECT file_id, CAST(column_pos AS INT) AS column_pos, header_name, resolved,
       CASE WHEN resolved IS NULL THEN 'unknown'
            WHEN min(column_pos) OVER (PARTITION BY file_id, resolved) < column_pos THEN 'duplicate'
            WHEN header_name = resolved THEN 'exact' ELSE 'case' END AS status
FROM r
