-- Every line that is not blank, with those of its fields that have the declared JSON type.
WITH lines AS (
    SELECT load_no, regexp_replace(payload, '[\r\n]', ' ', 'g') AS payload FROM web_landing
),
documents AS (
    SELECT *,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM lines
),
events AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(doc ->> '$.ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}')
                     AND left(doc ->> '$.ts', 4) <> '0000'
                THEN try_strptime(doc ->> '$.ts', '%Y-%m-%dT%H:%M:%S.%f') END AS ts,
           CASE WHEN json_type(doc, '$.visitor') = 'VARCHAR' THEN doc ->> '$.visitor' END AS visitor,
           CASE WHEN json_type(doc, '$.action') = 'VARCHAR' THEN doc ->> '$.action' END AS action,
           CASE WHEN json_type(doc, '$.customer_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.customer_id' AS BIGINT) END AS customer_id,
           CASE WHEN json_type(doc, '$.product_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.product_id' AS BIGINT) END AS product_id,
           CASE WHEN json_type(doc, '$.url') = 'VARCHAR' THEN doc ->> '$.url' END AS url
    FROM documents
)
SELECT load_no, id, ts, visitor, action, customer_id, product_id, url, IF(doc IS NULL, payload, NULL) AS corrupt_line
FROM events
WHERE trim(payload, ' ') <> ''
