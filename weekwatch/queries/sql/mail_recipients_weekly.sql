SELECT user_name, week_start,
    len(list_distinct(flatten(list(sent_to)))) AS addresses,
    len(list_distinct(flatten(list(outside)))) AS outside_addresses,
    count(*) FILTER (len(outside) > 0) AS outside_messages,
    CAST(sum(IF(len(outside) > 0, body_len, 0)) AS BIGINT) AS outside_chars
FROM (
    SELECT *,
        [trim(piece, ' ') FOR piece IN regexp_split_to_array(lower(coalesce(recipients, '')), '[,;]')
            IF trim(piece, ' ') != ''] AS sent_to,
        [address FOR address IN sent_to IF NOT ends_with(address, '@firm.example')] AS outside
    FROM _mail_messages
)
WHERE user_name IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
