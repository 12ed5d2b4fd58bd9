-- The date texts that are present but name no day.
SELECT date AS date_text, count(*) AS row_count, min(load_no) AS first_load, min(sale_id) AS first_sale_id
FROM sales_raw
WHERE date IS NOT NULL
    AND CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END IS NULL
GROUP BY date
