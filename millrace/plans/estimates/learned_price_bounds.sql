-- Fences around each product's earlier unit prices, and the newest load's prices outside them.
WITH priced AS (
    SELECT product_id, load_no = (SELECT max(load_no) FROM sales_raw) AS is_newest,
           ((revenue::DECIMAL(30, 2) * 200)::HUGEINT + quantity) // (2 * quantity::HUGEINT) AS cents
    FROM sales_raw
    WHERE product_id IS NOT NULL AND revenue > 0 AND quantity > 0
),
quartiles AS (
    SELECT product_id, count(*) AS training_rows,
           list(cents ORDER BY cents)[(count(*) + 3) // 4] AS q1,
           list(cents ORDER BY cents)[(3 * count(*) + 3) // 4] AS q3
    FROM priced
    WHERE NOT is_newest
    GROUP BY product_id
    HAVING count(*) >= 10
),
bounds AS (SELECT *, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM quartiles)
SELECT product_id, training_rows, low / 100 AS low_price, high / 100 AS high_price,
       count(cents) AS checked_rows, count(*) FILTER (cents < low OR cents > high) AS flagged_rows
FROM bounds LEFT JOIN (SELECT * FROM priced WHERE is_newest) USING (product_id)
GROUP BY product_id, training_rows, low, high
