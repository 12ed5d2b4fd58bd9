-- Northern and southern rows and marked-up revenue per day.
WITH regions AS (
    SELECT true AS is_north, date, revenue FROM sales_north UNION ALL SELECT false, date, revenue FROM sales_south
),
dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM regions
)
SELECT date,
       count(*) FILTER (is_north) AS north_rows,
       count(*) FILTER (NOT is_north) AS south_rows,
       coalesce(sum(revenue) FILTER (is_north) * 1.05, 0)::DOUBLE AS north_revenue,
       coalesce(sum(revenue) FILTER (NOT is_north) * 1.05, 0)::DOUBLE AS south_revenue,
       coalesce(sum(revenue) * 1.05, 0)::DOUBLE AS total_revenue
FROM dated
GROUP BY date
