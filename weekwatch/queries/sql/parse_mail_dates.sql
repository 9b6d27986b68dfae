SELECT event_id, date_text, event_time, week_start FROM _mail_messages
