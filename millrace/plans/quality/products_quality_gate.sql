-- Each strict rule's counts, and whether the table may be published.
WITH counts AS (
    SELECT count(*) AS total, count(product_id) AS with_id, count(updated_at) AS with_time,
           with_id = total AND with_time = total AS all_pass
    FROM products_raw
),
rules AS (
    SELECT 'valid_product_id' AS rule_name, with_id AS passed, * FROM counts
    UNION ALL SELECT 'valid_timestamp', with_time, * FROM counts
)
SELECT rule_name, passed, total - passed AS failed,
       IF(all_pass, 'published', 'failed') AS outcome, IF(all_pass, total, 0) AS visible_rows
FROM rules
