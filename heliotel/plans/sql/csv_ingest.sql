WITH l AS (SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS t FROM upload_lines),
h AS (SELECT file_id, string_split(t, ',') AS names FROM l WHERE line_no = 0),
d AS (SELECT file_id, line_no, string_split(t, ',') AS cells FROM l WHERE line_no > 0 AND t <> '')
SELECT d.file_id, d.line_no, CAST(i AS INT) AS column_pos, trim(h.names[i], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS column_name,
       CASE WHEN i <= len(d.cells) THEN d.cells[i] END AS cell
FROM d JOIN h ON h.file_id = d.file_id, range(1, len(h.names) + 1) r(i)
