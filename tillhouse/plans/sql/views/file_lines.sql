-- The header is line 0.
SELECT file_path, location_id, business_date, kind, line_no,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"')
                              ELSE field END) AS fields
FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, unnest(range(len(lines))) AS line_no
      FROM (SELECT * EXCLUDE (body), regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS lines
            FROM file_texts))
