WITH messages AS (
    SELECT row_number() OVER () AS message, user_name, week_start, lower(body) AS body
    FROM _mail_messages
    WHERE user_name IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_name, week_start, topic, count(DISTINCT message) AS messages, list_sort(list(DISTINCT lower(word))) AS words
FROM messages
JOIN watch_words ON CASE WHEN contains(body, lower(word))
    THEN regexp_matches(body, '(^|[^\pL\pN_])' || regexp_escape(lower(word)) || '($|[^\pL\pN_])') END
WHERE topic IS NOT NULL AND word != ''
GROUP BY ALL
