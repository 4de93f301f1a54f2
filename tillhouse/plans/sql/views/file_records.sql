SELECT r.location_id, r.business_date, r.kind, r.line_no,
       map(h.fields, list_resize(r.fields, len(h.fields))) AS cell
FROM file_lines r JOIN file_lines h ON h.file_path = r.file_path AND h.line_no = 0
WHERE r.line_no > 0 AND len(r.fields) <= len(h.fields)
