-- Least squares over each store's full calendar of daily totals, projected 14 days ahead.
WITH days AS (
    SELECT store_id, sold_at::DATE - DATE '1970-01-01' AS day, (sum(revenue) * 1.05)::DOUBLE AS total
    FROM sales_raw
    WHERE store_id IS NOT NULL AND sold_at IS NOT NULL AND revenue IS NOT NULL
    GROUP BY store_id, day
),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM days HAVING max(day) - min(day) + 1 >= 14),
calendar AS (
    SELECT store_id, last_day, unnest(generate_series(first_day, last_day)) AS day
    FROM span, (SELECT DISTINCT store_id FROM days)
),
centred AS (
    SELECT *, avg(day) OVER weekday AS mean_day, avg(coalesce(total, 0)) OVER weekday AS mean_total
    FROM calendar LEFT JOIN days USING (store_id, day)
    WINDOW weekday AS (PARTITION BY store_id, (last_day - day) % 7)
),
fitted AS (
    SELECT *,
           regr_slope(coalesce(total, 0) - mean_total, day - mean_day) OVER (PARTITION BY store_id) AS slope
    FROM centred
)
SELECT store_id, DATE '1970-01-01' + (day + 14)::INT AS forecast_date,
       mean_total + slope * (day + 14 - mean_day) AS forecast_revenue
FROM fitted
WHERE day > last_day - 14
