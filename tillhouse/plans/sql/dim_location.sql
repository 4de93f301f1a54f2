SELECT location_id, location_name, NULL::VARCHAR AS timezone FROM named_stores
