-- Marked-up revenue per day.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM sales_raw
)
SELECT date, (sum(revenue) * 1.05)::DOUBLE AS total_revenue
FROM dated
GROUP BY date
