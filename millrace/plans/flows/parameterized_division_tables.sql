-- A full copy of the sales for each name in the list variable tables_list.
SELECT 'table_' || unnest(coalesce(getvariable('tables_list'), ['default'])) AS table_name, * FROM sales_raw
