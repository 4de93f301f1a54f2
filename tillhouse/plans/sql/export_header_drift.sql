WITH headers AS (
    SELECT file_path, kind, fields FROM file_lines WHERE line_no = 0
), norms AS (
    SELECT kind, fields AS usual FROM headers GROUP BY kind, fields
    QUALIFY row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, min(file_path)) = 1
)
SELECT file_path, kind,
       list_sort([name FOR name IN usual IF name NOT IN fields]) AS missing_columns,
       list_sort([name FOR name IN fields IF name NOT IN usual]) AS added_columns,
       [name FOR name IN usual IF name IN fields] <> [name FOR name IN fields IF name IN usual]
           AS reordered
FROM headers JOIN norms USING (kind)
WHERE fields <> usual
