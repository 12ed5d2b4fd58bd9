-- Every sale with its date parsed and its revenue marked up.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM sales_raw
)
SELECT * REPLACE ((revenue::DECIMAL(30, 2) * 1.05)::DOUBLE AS revenue) FROM dated
