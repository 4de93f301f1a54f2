PIVOT (SELECT * FROM monthly_revenue) ON 'revenue_' || sales_year USING max(revenue)
GROUP BY location_id, sales_month
