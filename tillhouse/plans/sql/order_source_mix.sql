SELECT *, sales::DOUBLE / nullif(sum(sales) OVER (PARTITION BY location_id), 0) AS sales_share
FROM (SELECT location_id, order_source, coalesce(sum(amount), 0)::DECIMAL(22,2) AS sales
      FROM order_rows WHERE order_source IS NOT NULL GROUP BY location_id, order_source)
