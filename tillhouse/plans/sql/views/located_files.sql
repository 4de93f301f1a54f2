SELECT file_path, content, business_date,
       CASE WHEN business_date IS NOT NULL THEN split_part(file_path, '/', 1) END AS location_id,
       CASE WHEN business_date IS NOT NULL THEN nullif(regexp_extract(file_path,
           '^\d+/\d+/(OrderDetails|PaymentDetails|ItemSelectionDetails|ModifiersSelectionDetails'
           || '|TimeEntries|CashEntries|KitchenTimings|HouseAccountExport)\.csv$', 1), '')
       END AS kind
FROM (SELECT *, try_strptime(regexp_extract(file_path, '^\d+/(\d{8})/', 1), '%Y%m%d')::DATE
                AS business_date
      FROM export_files)
