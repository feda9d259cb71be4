WITH c AS (
  SELECT file_id, string_agg(CAST(line_no AS VARCHAR) || ':' || hex(line), ',' ORDER BY line_no) AS content
  FROM upload_lines GROUP BY file_id),
f AS (SELECT c.file_id, c.content, u.received_at FROM c JOIN upload_files u ON u.file_id = c.file_id),
g AS (SELECT content, arg_min(file_id, (received_at, file_id)) AS kept, list(file_id) AS ids, count(*) AS n
      FROM f GROUP BY content HAVING count(*) >= 2)
SELECT kept AS kept_file_id, list_sort(list_filter(ids, lambda x: x <> kept)) AS duplicate_file_ids,
       CAST(n AS INT) AS copies
FROM g
