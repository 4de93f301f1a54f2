WITH counted AS (
    SELECT t.file_path, t.is_utf8, coalesce(any_value(len(h.fields)), 0)::INT AS header_fields,
           count(*) FILTER (len(r.fields) = len(h.fields)) AS good_records,
           count(*) FILTER (len(r.fields) < len(h.fields)) AS short_records,
           count(*) FILTER (len(r.fields) > len(h.fields)) AS malformed_records
    FROM file_texts t
    LEFT JOIN file_lines h ON h.file_path = t.file_path AND h.line_no = 0
    LEFT JOIN file_lines r ON r.file_path = t.file_path AND r.line_no > 0
    GROUP BY t.file_path, t.is_utf8
)
SELECT file_path, kind, octet_length(content) AS byte_count,
       CASE WHEN kind IS NULL THEN NULL WHEN octet_length(content) = 0 THEN 'empty'
            WHEN is_utf8 THEN 'utf-8' ELSE 'latin-1' END AS encoding,
       header_fields, good_records, short_records, malformed_records
FROM located_files LEFT JOIN counted USING (file_path)
