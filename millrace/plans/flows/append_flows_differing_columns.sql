-- The rows of both regions; northern ones have no channel.
SELECT 'north_sales_flow' AS flow_name, * FROM sales_north
UNION ALL BY NAME
SELECT 'south_sales_flow' AS flow_name, * FROM sales_south
