WITH shown AS (
    SELECT week_start, tactic, count(*) AS users
    FROM (SELECT week_start, unnest(tactics) AS tactic FROM _tagged_weeks)
    GROUP BY ALL
)
SELECT shown.*, active_users, shown.users / active_users AS share, coalesce(earlier.users, 0) AS previous_users
FROM shown
JOIN (SELECT week_start, count(*) AS active_users FROM combined_profile GROUP BY ALL) USING (week_start)
LEFT JOIN shown AS earlier ON earlier.tactic = shown.tactic AND earlier.week_start = shown.week_start - 7
