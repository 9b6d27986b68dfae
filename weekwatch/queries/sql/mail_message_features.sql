SELECT event_id, user_name, body_len, kw_hit FROM _mail_messages
