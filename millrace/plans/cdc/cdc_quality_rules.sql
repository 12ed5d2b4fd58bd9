-- Each attempt at a load of product changes: what the rules found, and what the two tables held afterwards.
WITH verdicts AS (
    SELECT load_no, rule_name, policy, count(*) FILTER (WHERE holds) AS passed, count(*) - passed AS failed
    FROM (
        SELECT load_no,
               unnest(['known_category', 'positive_price', 'valid_product_id', 'valid_timestamp']) AS rule_name,
               unnest(['warn', 'drop', 'fail', 'fail']) AS policy,
               unnest([category IS NOT NULL, price > 0, product_id IS NOT NULL, updated_at IS NOT NULL]) AS holds
        FROM products_raw
    )
    GROUP BY load_no, rule_name, policy
),
halt AS (SELECT min(load_no) AS halted_at FROM verdicts WHERE policy = 'fail' AND failed > 0),
attempts AS (
    SELECT 1 AS run_no, verdicts.*, IF(load_no = halted_at, 'halted', 'applied') AS outcome
    FROM verdicts, halt WHERE coalesce(load_no <= halted_at, true)
    UNION ALL
    SELECT 2, verdicts.* REPLACE (replace(policy, 'fail', 'drop') AS policy), 'applied'
    FROM verdicts, halt WHERE load_no >= halted_at
),
changes AS (
    SELECT * FROM products_raw
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY load_no, change_id) = 1
),
applied AS (
    SELECT * FROM changes
    WINDOW earlier_loads AS (
        PARTITION BY product_id ORDER BY load_no GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(updated_at > max(updated_at) OVER earlier_loads, true)
),
products AS (
    SELECT tried.load_no, outcome, count(*) AS versions, arg_max(price, updated_at) AS price
    FROM (SELECT DISTINCT load_no, outcome FROM attempts) tried
    JOIN applied ON applied.load_no < tried.load_no + (outcome = 'applied')::BIGINT
    GROUP BY tried.load_no, outcome, product_id
)
SELECT attempts.*, count(versions) AS scd1_rows, coalesce(sum(versions), 0)::BIGINT AS scd2_rows,
       coalesce(sum(price), 0)::DOUBLE AS scd1_price_sum
FROM attempts LEFT JOIN products USING (load_no, outcome)
GROUP BY ALL
