-- Marked-up sales per store and day.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM sales_raw
)
SELECT store_id, date, count(*) AS sale_rows,
       (sum(revenue) * 1.05)::DOUBLE AS total_revenue,
       (min(revenue)::DECIMAL(30, 2) * 1.05)::DOUBLE AS min_revenue,
       (max(revenue)::DECIMAL(30, 2) * 1.05)::DOUBLE AS max_revenue,
       (sum(revenue) * 1.05)::DOUBLE / count(revenue) AS average_revenue,
       max(load_no) AS refreshed_load
FROM dated
GROUP BY store_id, date
