WITH movements AS (
    SELECT location_id, business_date, coalesce(drawer_name, 'Unspecified') AS drawer_name,
           paid_at AS moment, coalesce(total, 0) AS amount, true AS is_sale
    FROM stored_payments
    WHERE payment_type = 'Cash' AND (status IS NULL OR status NOT IN ('DENIED', 'VOIDED'))
    UNION ALL
    SELECT location_id, business_date, coalesce(drawer_name, 'Unspecified'), entry_ts,
           coalesce(amount, 0), false
    FROM stored_cash
)
SELECT location_id, business_date, drawer_name,
       sum(if(is_sale, amount, 0))::DECIMAL(22,2) AS cash_sales,
       sum(if(is_sale, 0, amount))::DECIMAL(22,2) AS other_cash,
       sum(amount)::DECIMAL(22,2) AS net_cash,
       least(min(balance), 0)::DECIMAL(22,2) AS lowest_balance
FROM (SELECT *, sum(amount) OVER (PARTITION BY location_id, business_date, drawer_name
                                  ORDER BY moment NULLS LAST) AS balance
      FROM movements)
GROUP BY location_id, business_date, drawer_name
