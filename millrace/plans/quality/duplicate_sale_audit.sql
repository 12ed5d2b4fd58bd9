-- The sales that have more than one row across all feeds.
WITH feeds AS (
    SELECT 1 AS feed_no, * FROM sales_raw
    UNION ALL BY NAME SELECT 2 AS feed_no, * FROM sales_north
    UNION ALL BY NAME SELECT 3 AS feed_no, * FROM sales_south
)
SELECT sale_id, count(*) AS row_count, count(DISTINCT feed_no)::INT AS feed_count,
       min(load_no) AS first_load, max(load_no) AS last_load,
       count(DISTINCT revenue) + bool_or(revenue IS NULL)::INT AS revenue_variants,
       min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM feeds
GROUP BY sale_id
HAVING count(*) > 1
