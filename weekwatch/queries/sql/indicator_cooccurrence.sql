SELECT a.indicator AS indicator_a, b.indicator AS indicator_b,
    count(*) FILTER (a.fired) AS a_count, count(*) FILTER (b.fired) AS b_count,
    count(*) FILTER (a.fired AND b.fired) AS both_count,
    both_count / nullif(count(*) FILTER (a.fired OR b.fired), 0) AS jaccard
FROM _indicator_values AS a JOIN _indicator_values AS b ON a.entity_key = b.entity_key AND a.indicator < b.indicator
GROUP BY a.indicator, b.indicator
