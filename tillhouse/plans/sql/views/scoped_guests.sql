SELECT 'all' AS scope, * FROM guest_profiles
UNION ALL
SELECT restaurant_id::VARCHAR, * FROM guest_profiles SEMI JOIN restaurants USING (restaurant_id)
