SELECT user_name, week_start, user_name || '|' || strftime(week_start, '%Y-%m-%d') AS entity_key,
    * EXCLUDE (user_name, week_start)
FROM host_profile
FULL JOIN auth_profile USING (user_name, week_start)
FULL JOIN mail_profile USING (user_name, week_start)
