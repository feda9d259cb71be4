-- Every supplied cell of a CSV data line under its first resolved header position, with its status.
WITH l AS (SELECT file_id, line_no, line, regexp_replace(line, '\r$', '') AS t FROM upload_lines),
h AS (SELECT file_id, string_split(t, ',') AS names FROM l WHERE line_no = 0),
n AS (SELECT file_id, i, lower(regexp_replace(names[i], '^\s+|\s+$', '', 'g')) AS name
      FROM h, range(1, len(names) + 1) r(i)),
rs AS (SELECT n.file_id, n.i, CASE WHEN n.name = 'timestamp' THEN 'timestamp' ELSE c.signal END AS resolved
       FROM n LEFT JOIN signal_catalog c ON lower(c.signal) = n.name),
fp AS (SELECT file_id, resolved, min(i) AS i FROM rs WHERE resolved IS NOT NULL GROUP BY ALL),
d AS (SELECT file_id, line_no, line, string_split(t, ',') AS cells FROM l WHERE line_no > 0 AND t <> ''),
x AS (SELECT d.file_id, d.line_no, fp.resolved, CASE WHEN fp.i <= len(d.cells) THEN d.cells[fp.i] END AS cell
      FROM d JOIN fp ON fp.file_id = d.file_id)
SELECT x.file_id, x.line_no, x.resolved, coalesce(c.ordinal, 0) AS ordinal,
       CASE WHEN x.cell IS NULL OR x.cell = '' THEN NULL WHEN regexp_full_match(x.cell, '[+-]?\d+(\.\d+)?') THEN CAST(x.cell AS DOUBLE) END AS v,
       x.cell IS NOT NULL AND x.cell <> '' AS supplied,
       CASE WHEN x.cell IS NULL OR x.cell = '' THEN NULL
            WHEN NOT regexp_full_match(x.cell, '[+-]?\d+(\.\d+)?') THEN 'not_number'
            WHEN x.resolved = 'timestamp' AND CAST(x.cell AS DOUBLE) <> floor(CAST(x.cell AS DOUBLE)) THEN 'not_integer'
            WHEN c.data_type = 'bool' AND CAST(x.cell AS DOUBLE) NOT IN (0, 1) THEN 'not_boolean'
            WHEN c.data_type NOT IN ('float', 'bool') AND CAST(x.cell AS DOUBLE) <> floor(CAST(x.cell AS DOUBLE)) THEN 'not_integer'
            WHEN c.data_type NOT IN ('float', 'bool') AND (
                 CAST(x.cell AS DOUBLE) < CASE c.data_type WHEN 'int32' THEN -2147483648 ELSE 0 END
              OR CAST(x.cell AS DOUBLE) > CASE c.data_type WHEN 'uint8' THEN 255 WHEN 'uint16' THEN 65535
                        WHEN 'int32' THEN 2147483647 WHEN 'uint32' THEN 4294967295 ELSE 9223372036854774784 END)
                 THEN 'out_of_range' END AS problem
FROM x LEFT JOIN signal_catalog c ON c.signal = x.resolved
