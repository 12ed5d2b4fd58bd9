-- Each day's ten products with the most revenue.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM sales_raw
)
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY sum(revenue) DESC, product_id))::INT AS rank_no, product_id,
       (sum(revenue) * 1.05)::DOUBLE AS total_revenue,
       sum(revenue)::DOUBLE / (sum(sum(revenue)) OVER (PARTITION BY date))::DOUBLE AS revenue_share
FROM dated
WHERE date IS NOT NULL AND product_id IS NOT NULL AND revenue > 0
GROUP BY date, product_id
QUALIFY rank_no <= 10
