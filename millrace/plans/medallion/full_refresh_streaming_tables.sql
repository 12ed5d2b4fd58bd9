-- Daily revenue with the new rate on the newest load only, and with it on all loads.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM sales_raw
)
SELECT date,
       sum(revenue::DECIMAL(30, 2) * IF(load_no = (SELECT max(load_no) FROM sales_raw), 1.10, 1.05))::DOUBLE
           AS revenue_before,
       (sum(revenue) * 1.10)::DOUBLE AS revenue_after,
       count(*) AS silver_rows
FROM dated
GROUP BY date
