SELECT r.kind, r.location_id, r.business_date, r.line_no, h.fields AS column_names,
       list_resize(r.fields, len(h.fields)) AS cells,
       row_number() OVER (PARTITION BY r.file_path ORDER BY r.line_no) <= 5 AS in_preview
FROM file_lines r JOIN file_lines h ON h.file_path = r.file_path AND h.line_no = 0
WHERE r.line_no > 0 AND len(r.fields) <= len(h.fields)
