-- Latin-1 is decoded byte by byte: each byte is the code point of its character.
SELECT file_path, location_id, business_date, kind, utf8 IS NOT NULL AS is_utf8,
       CASE WHEN utf8 IS NOT NULL THEN regexp_replace(utf8, '^\x{FEFF}', '')
            ELSE array_to_string(list_transform(regexp_extract_all(hex(content), '..'),
                                                lambda byte: chr(('0x' || byte)::INTEGER)), '')
       END AS body
FROM (SELECT *, try(decode(content)) AS utf8 FROM located_files WHERE kind IS NOT NULL)
