SELECT *, row_number() OVER (ORDER BY peak_tags DESC, tagged_weeks DESC, user_name) AS place
FROM (
    SELECT user_name, count(*) AS active_weeks, count(*) FILTER (len(tags) > 0) AS tagged_weeks,
        list_sort(list_distinct(flatten(list(tactics)))) AS tactics,
        CAST(max(len(tags)) AS INT) AS peak_tags, first(week_start ORDER BY len(tags) DESC, week_start) AS peak_week
    FROM _tagged_weeks
    GROUP BY user_name
)
WHERE tagged_weeks > 0
