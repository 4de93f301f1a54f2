SELECT DISTINCT location_id, business_date FROM order_details
