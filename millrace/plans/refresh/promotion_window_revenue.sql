-- The sales within each promotion's period and amount band.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM sales_raw
),
sales AS (SELECT date, revenue FROM dated WHERE date IS NOT NULL AND revenue IS NOT NULL)
SELECT promo_id, promo_name, count(date) AS sale_rows, count(DISTINCT date) AS sale_days,
       coalesce(sum(revenue) * 1.05, 0)::DOUBLE AS total_revenue
FROM promotions
LEFT JOIN sales ON coalesce(date >= first_day, true) AND coalesce(date <= last_day, true)
    AND coalesce(revenue >= min_revenue, true) AND coalesce(revenue < max_revenue, true)
GROUP BY promo_id, promo_name
