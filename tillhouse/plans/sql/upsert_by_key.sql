WITH target AS (
    SELECT * FROM payment_rows WHERE payment_id IS NOT NULL AND business_date < '2025-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY location_id DESC, business_date DESC, line_no DESC) = 1
), batch AS (
    SELECT * FROM payment_rows WHERE payment_id IS NOT NULL AND business_date >= '2025-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY location_id DESC, business_date DESC, line_no DESC) = 1
)
SELECT b.payment_id, b.business_date, t.payment_type, t.amount,
       coalesce(t.refund_amount, 0) > 0 AS refunded, b.tip, b.status, b.email,
       CASE WHEN t.payment_id IS NULL THEN 'inserted'
            WHEN b.business_date <> t.business_date OR b.tip IS DISTINCT FROM t.tip
              OR b.status IS DISTINCT FROM t.status OR b.email IS DISTINCT FROM t.email
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM batch b LEFT JOIN target t ON t.payment_id = b.payment_id
UNION ALL
SELECT payment_id, business_date, payment_type, amount, coalesce(refund_amount, 0) > 0, tip, status,
       email, 'untouched'
FROM target ANTI JOIN batch USING (payment_id)
