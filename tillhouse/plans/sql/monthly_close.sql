WITH sold AS (
    SELECT location_id, date_trunc('month', business_date)::DATE AS month_start,
           sum(gross_price) FILTER (stands) AS gross_sales,
           sum(discount) FILTER (stands) AS discounts, sum(net_price) FILTER (stands) AS net_sales,
           sum(tax) FILTER (stands) AS tax,
           sum(net_price) FILTER (stands AND tax_exempt) AS exempt_sales,
           sum(net_price) FILTER (stands AND is_deferred) AS deferred_sales,
           sum(net_price) FILTER (voided) AS voided_sales
    FROM (SELECT *, voided IS NOT TRUE AS stands FROM stored_items) GROUP BY 1, 2
), paid AS (
    SELECT location_id, date_trunc('month', business_date)::DATE AS month_start,
           coalesce(sum(total) FILTER (stands), 0) AS takings, sum(tip) FILTER (stands) AS tips,
           sum(gratuity) FILTER (stands) AS gratuities,
           coalesce(sum(refund_amount) FILTER (stands AND refund_amount > 0), 0)
           + coalesce(sum(refund_tip_amount) FILTER (stands AND refund_amount > 0), 0) AS refunds,
           takings - refunds AS net_takings, sum(total) FILTER (status = 'VOIDED') AS voided_takings
    FROM (SELECT *, coalesce(status, '') NOT IN ('DENIED', 'VOIDED') AS stands FROM stored_payments)
    GROUP BY 1, 2
)
SELECT location_id, month_start,
       coalesce(COLUMNS(* EXCLUDE (location_id, month_start)), 0)::DECIMAL(22,2)
FROM (FROM sold FULL JOIN paid USING (location_id, month_start))
