-- Each sale under its store's division, if that is in the list variable tables_list.
SELECT 'table_' || coalesce(division, 'unassigned') AS table_name, sales_raw.*
FROM sales_raw
LEFT JOIN stores
    ON stores.store_id = sales_raw.store_id
    AND list_contains(coalesce(getvariable('tables_list'), ['default']), division)
