WITH l AS (SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS t FROM upload_lines),
h AS (SELECT file_id, string_split(t, ',') AS names FROM l WHERE line_no = 0),
n AS (SELECT file_id, i, lower(regexp_replace(names[i], '^\s+|\s+$', '', 'g')) AS name
      FROM h, range(1, len(names) + 1) r(i)),
k AS (SELECT n.file_id, n.i FROM n WHERE n.name = 'timestamp' OR n.name IN (SELECT lower(signal) FROM signal_catalog)),
d AS (SELECT file_id, line_no, string_split(t, ',') AS cells FROM l WHERE line_no > 0 AND t <> ''),
c AS (SELECT d.file_id, d.line_no, k.i, CASE WHEN k.i <= len(d.cells) THEN d.cells[k.i] END AS cell
      FROM d JOIN k ON k.file_id = d.file_id),
p AS (SELECT *, regexp_extract(cell, '^\s*([+-]?(?:Infinity|(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?))', 1) AS num FROM c)
SELECT file_id, line_no, CAST(i AS INT) AS column_pos,
       CASE WHEN num IS NULL OR num = '' THEN NULL
            WHEN num LIKE '%Infinity' THEN CASE WHEN num LIKE '-%' THEN -'Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
            ELSE CAST(num AS DOUBLE) END AS value,
       CASE WHEN (num IS NULL OR num = '') AND cell <> '' THEN cell END AS raw
FROM p
