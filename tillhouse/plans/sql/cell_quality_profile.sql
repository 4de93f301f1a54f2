WITH typed AS (
    SELECT table_name, cell_type, unnest(names) AS column_name FROM (VALUES
        ('order_details', 'whole', ['order_number', 'checks', 'guest_count']),
        ('order_details', 'time', ['opened_at', 'paid_at', 'closed_at']),
        ('order_details', 'money', ['discount_amount', 'amount', 'tax', 'tip', 'gratuity',
                                    'total']),
        ('order_details', 'boolean', ['voided']),
        ('order_details', 'duration', ['duration']),
        ('payment_details', 'whole', ['check_number']),
        ('payment_details', 'time', ['paid_at', 'refunded_at', 'void_date']),
        ('payment_details', 'money', ['amount', 'tip', 'gratuity', 'total', 'swiped_amount',
                                      'keyed_amount', 'refund_amount', 'refund_tip_amount']),
        ('item_selections', 'whole', ['order_number']),
        ('item_selections', 'money', ['gross_price', 'discount', 'net_price', 'tax']),
        ('item_selections', 'quantity', ['qty']),
        ('item_selections', 'boolean', ['voided', 'is_deferred', 'tax_exempt']),
        ('modifier_selections', 'money', ['gross_price', 'discount', 'net_price']),
        ('modifier_selections', 'quantity', ['qty']),
        ('modifier_selections', 'boolean', ['voided']),
        ('time_entries', 'time', ['clock_in', 'clock_out']),
        ('time_entries', 'boolean', ['auto_clock_out']),
        ('time_entries', 'quantity', ['total_hours', 'unpaid_break_time', 'payable_hours',
                                      'regular_hours', 'overtime_hours']),
        ('time_entries', 'money', ['non_cash_tips', 'wage']),
        ('cash_entries', 'time', ['entry_ts']),
        ('cash_entries', 'money', ['amount']),
        ('kitchen_timings', 'whole', ['check_number', 'expediter_level']),
        ('kitchen_timings', 'time', ['fired_at', 'bumped_at'])
    ) AS declared(table_name, cell_type, names)
), records(table_name, record) AS (
    SELECT 'order_details', to_json(t) FROM order_details t
    UNION ALL SELECT 'payment_details', to_json(t) FROM payment_details t
    UNION ALL SELECT 'item_selections', to_json(t) FROM item_selections t
    UNION ALL SELECT 'modifier_selections', to_json(t) FROM modifier_selections t
    UNION ALL SELECT 'time_entries', to_json(t) FROM time_entries t
    UNION ALL SELECT 'cash_entries', to_json(t) FROM cash_entries t
    UNION ALL SELECT 'kitchen_timings', to_json(t) FROM kitchen_timings t
), texts AS (
    SELECT table_name, column_name, cell_type, json_extract_string(record, column_name) AS raw,
           count(record) AS cells
    FROM typed LEFT JOIN records USING (table_name) GROUP BY ALL
), judged AS (
    SELECT *, @text(raw) IS NULL AS missing,
           CASE cell_type WHEN 'money' THEN @money(raw) IS NOT NULL
                          WHEN 'quantity' THEN @quantity(raw) IS NOT NULL
                          WHEN 'whole' THEN @whole(raw) IS NOT NULL
                          WHEN 'boolean' THEN @boolean(raw) IS NOT NULL
                          WHEN 'time' THEN @time(raw) IS NOT NULL
                          ELSE @duration(raw) IS NOT NULL END AS fits
    FROM texts
)
SELECT table_name, column_name, cell_type,
       sum(if(missing, cells, 0))::BIGINT AS missing_cells,
       sum(if(fits, cells, 0))::BIGINT AS valid_cells,
       sum(if(missing OR fits, 0, cells))::BIGINT AS junk_cells,
       first(raw ORDER BY cells DESC, raw) FILTER (NOT missing AND NOT fits) AS top_junk
FROM judged GROUP BY table_name, column_name, cell_type
