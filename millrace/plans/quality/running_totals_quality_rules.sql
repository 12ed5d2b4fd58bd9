-- Per load and rule, the changed store-day totals that passed and failed, and what readers then saw of all totals.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM sales_raw
),
totals AS (
    SELECT load_no, date, sum(sum(revenue)) OVER by_load * 1.05 AS total_revenue,
           lead(load_no) OVER by_load AS next_load
    FROM dated
    GROUP BY load_no, store_id, date
    WINDOW by_load AS (PARTITION BY store_id, date ORDER BY load_no)
),
verdicts AS (
    SELECT load_no, rule_name, policy, count(*) FILTER (WHERE holds) AS passed, count(*) - passed AS failed
    FROM (
        SELECT load_no, unnest(['valid_date', 'positive_revenue']) AS rule_name, unnest(['warn', 'drop']) AS policy,
               unnest([date IS NOT NULL, total_revenue > 0]) AS holds
        FROM totals
    )
    GROUP BY load_no, rule_name, policy
)
SELECT verdicts.*, count(total_revenue) AS visible_rows, coalesce(sum(total_revenue), 0)::DOUBLE AS visible_revenue
FROM verdicts
LEFT JOIN totals
    ON totals.load_no <= verdicts.load_no AND coalesce(next_load > verdicts.load_no, true) AND total_revenue > 0
GROUP BY ALL
