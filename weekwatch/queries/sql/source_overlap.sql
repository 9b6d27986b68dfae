WITH held AS (
    SELECT basis, entity_key,
        bool_or(source = 'host') AS in_host, bool_or(source = 'auth') AS in_auth, bool_or(source = 'mail') AS in_mail
    FROM (
        SELECT 'profile' AS basis, * FROM split_profiles
        UNION ALL SELECT 'test', * FROM split_profiles WHERE split = 'test'
        UNION ALL SELECT 'aligned_test', * FROM split_profiles WHERE aligned_split = 'test'
    )
    GROUP BY ALL
), patterns AS (
    SELECT unnest(['profile', 'test', 'aligned_test']) AS basis,
        bits & 1 > 0 AS in_host, bits & 2 > 0 AS in_auth, bits & 4 > 0 AS in_mail
    FROM range(1, 8) AS numbers(bits)
)
SELECT *, user_weeks / nullif(sum(user_weeks) OVER (PARTITION BY basis), 0) AS share
FROM (
    SELECT basis, in_host, in_auth, in_mail, count(entity_key) AS user_weeks
    FROM patterns LEFT JOIN held USING (basis, in_host, in_auth, in_mail)
    GROUP BY ALL
)
