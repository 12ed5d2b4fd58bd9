-- The sales that break a rule, with the names of all they break.
SELECT *, concat_ws(',',
    IF(revenue > 0, NULL, 'positive_revenue'),
    IF( CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END IS NULL, 'valid_date', NULL),
    IF(product_id IS NULL, 'valid_id', NULL)) AS failed_rules
FROM sales_raw
WHERE failed_rules <> ''
