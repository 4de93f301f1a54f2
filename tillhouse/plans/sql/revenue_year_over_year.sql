SELECT m.*, earlier.revenue AS prior_year_revenue
FROM monthly_revenue m LEFT JOIN monthly_revenue earlier ON earlier.location_id = m.location_id
    AND earlier.sales_month = m.sales_month AND earlier.sales_year = m.sales_year - 1
