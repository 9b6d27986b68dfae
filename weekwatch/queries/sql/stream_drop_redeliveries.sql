SELECT DISTINCT * EXCLUDE (received_at) FROM auth_log
