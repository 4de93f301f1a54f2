SELECT scope, coalesce(revenue, 0)::DECIMAL(22,2) AS revenue, coalesce(orders, 0) AS orders,
       coalesce(tips, 0)::DECIMAL(22,2) AS tips, coalesce(tip_percents, 0) AS tip_percents,
       coalesce(customers, 0) AS customers, coalesce(members, 0) AS loyalty_members
FROM (SELECT restaurant_id::VARCHAR AS scope FROM restaurants UNION ALL SELECT 'all')
LEFT JOIN (SELECT scope, sum(amount) AS revenue, count(*) AS orders, sum(tip) AS tips,
                  sum(tip_percent) AS tip_percents
           FROM scoped_orders GROUP BY scope) USING (scope)
LEFT JOIN (SELECT scope, count(*) AS customers,
                  count(*) FILTER (loyalty_status = 'active') AS members
           FROM scoped_guests GROUP BY scope) USING (scope)
