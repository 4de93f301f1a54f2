SELECT *, (sum(amount) OVER (PARTITION BY account_number ORDER BY business_date, payment_id)
          )::DECIMAL(22,2) AS balance_after
FROM (SELECT payment_id AS txn_id, house_account_number AS account_number, payment_id,
             business_date,
             (coalesce(total, 0) - coalesce(refund_amount, 0) - coalesce(refund_tip_amount, 0)
             )::DECIMAL(22,2) AS amount
      FROM stored_payments
      WHERE house_account_number IS NOT NULL
        AND (status IS NULL OR status NOT IN ('DENIED', 'VOIDED')))
