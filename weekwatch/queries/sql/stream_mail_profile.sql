SELECT *, kw_hits >= 5 AS neg_keyword_spike, emails >= 80 AS email_surge FROM mail_profile
