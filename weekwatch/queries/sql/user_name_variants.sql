SELECT lower(trim(user_name, ' ')) AS folded_name,
    list_sort(list(DISTINCT user_name)) AS spellings,
    list_sort(list(DISTINCT log_name)) AS log_names,
    count(*) AS row_count,
    first(user_name ORDER BY own_rows DESC, user_name) AS main_spelling
FROM (SELECT log_name, user_name, count(*) OVER (PARTITION BY user_name) AS own_rows FROM _all_events)
WHERE user_name IS NOT NULL
GROUP BY folded_name
HAVING count(DISTINCT user_name) > 1
