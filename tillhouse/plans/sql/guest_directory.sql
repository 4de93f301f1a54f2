SELECT search_text, customer_id, full_name, concat(first_name[1], last_name[1]) AS initials, email,
       phone, loyalty_status IS NOT DISTINCT FROM 'active' AS is_loyalty, loyalty_points, orders,
       lifetime_spend, restaurant_name AS home_restaurant
FROM (SELECT *, concat(first_name, ' ', last_name) AS full_name,
             unnest(['', 'N KEL', '417']) AS search_text
      FROM guest_profiles)
JOIN guest_totals USING (customer_id)
LEFT JOIN restaurants USING (restaurant_id)
WHERE contains(lower(full_name), lower(search_text)) OR contains(lower(email), lower(search_text))
   OR contains(phone, search_text)
