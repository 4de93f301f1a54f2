SELECT location_id, date_trunc('month', opened_at)::DATE AS month_start,
       year(opened_at)::INT AS sales_year, month(opened_at)::INT AS sales_month,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS revenue
FROM order_rows WHERE opened_at IS NOT NULL GROUP BY ALL
