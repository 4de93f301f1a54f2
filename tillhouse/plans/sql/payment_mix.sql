SELECT location_id, payment_type, coalesce(sum(total), 0)::DECIMAL(22,2) AS payment,
       coalesce(sum(tip), 0)::DECIMAL(22,2) AS tip,
       row_number() OVER (PARTITION BY location_id ORDER BY payment DESC, payment_type)::INT
           AS payment_rank
FROM payment_rows WHERE payment_type IS NOT NULL
GROUP BY location_id, payment_type
