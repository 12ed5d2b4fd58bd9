-- Rows and amounts per day before and after dropping sales without positive revenue.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM sales_raw
)
SELECT date,
       count(*) AS bronze_rows,
       count(*) FILTER (revenue > 0) AS silver_rows,
       count(*) FILTER (revenue IS NULL OR revenue <= 0) AS dropped_rows,
       coalesce(sum(revenue), 0)::DOUBLE AS bronze_revenue,
       coalesce(sum(revenue) FILTER (revenue <= 0), 0)::DOUBLE AS dropped_revenue,
       coalesce(sum(revenue) FILTER (revenue > 0) * 1.05, 0)::DOUBLE AS gold_revenue
FROM dated
GROUP BY date
