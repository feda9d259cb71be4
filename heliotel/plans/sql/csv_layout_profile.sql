WITH l AS (SELECT file_id, line_no, line, regexp_replace(line, '\r$', '') AS t FROM upload_lines),
h AS (SELECT file_id, string_split(t, ',') AS names, ends_with(line, chr(13)) AS crlf FROM l WHERE line_no = 0),
n AS (SELECT h.file_id, i, regexp_replace(names[i], '^\s+|\s+$', '', 'g') AS name FROM h, range(1, len(names) + 1) r(i)),
rs AS (SELECT n.*, CASE WHEN lower(n.name) = 'timestamp' THEN 'timestamp' ELSE c.signal END AS resolved
       FROM n LEFT JOIN signal_catalog c ON lower(c.signal) = lower(n.name)),
hp AS (SELECT file_id, CAST(count(*) AS INT) AS header_columns,
              CAST(count(DISTINCT resolved) FILTER (WHERE resolved <> 'timestamp') AS INT) AS signals,
              coalesce(list(name ORDER BY i) FILTER (WHERE resolved IS NULL), []::VARCHAR[]) AS unknown_columns,
              bool_or(resolved = 'timestamp') AS has_timestamp
       FROM rs GROUP BY file_id),
d AS (SELECT l.file_id, len(string_split(l.t, ',')) AS n, coalesce(hp.header_columns, 0) AS w
      FROM l LEFT JOIN hp ON hp.file_id = l.file_id WHERE l.line_no > 0 AND l.t <> ''),
dc AS (SELECT file_id, count(*) AS data_lines, count(*) FILTER (WHERE n < w) AS short_lines,
              count(*) FILTER (WHERE n > w) AS long_lines FROM d GROUP BY file_id),
f AS (SELECT DISTINCT file_id FROM upload_lines)
SELECT f.file_id, coalesce(hp.header_columns, 0) AS header_columns, coalesce(hp.signals, 0) AS signals,
       coalesce(hp.unknown_columns, []::VARCHAR[]) AS unknown_columns, coalesce(hp.has_timestamp, false) AS has_timestamp,
       coalesce(dc.data_lines, 0) AS data_lines, coalesce(dc.short_lines, 0) AS short_lines,
       coalesce(dc.long_lines, 0) AS long_lines, coalesce(h.crlf, false) AS crlf
FROM f LEFT JOIN hp ON hp.file_id = f.file_id LEFT JOIN dc ON dc.file_id = f.file_id LEFT JOIN h ON h.file_id = f.file_id
