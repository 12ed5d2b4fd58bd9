-- The lines that are not sound events, each with the first thing that is wrong.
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
           CASE WHEN json_type(doc, '$.customer_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.customer_id' AS BIGINT) END AS customer_id,
           CASE WHEN json_type(doc, '$.product_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.product_id' AS BIGINT) END AS product_id
    FROM documents
)
SELECT load_no, payload,
       CASE WHEN doc IS NULL THEN 'not_an_object'
            WHEN id IS NULL THEN 'bad_id'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN customer_id IS NULL AND json_type(doc, '$.customer_id') <> 'NULL' THEN 'wrong_type'
            WHEN product_id IS NULL AND json_type(doc, '$.product_id') <> 'NULL' THEN 'wrong_type' END AS reason
FROM events
WHERE trim(payload, ' ') <> '' AND reason IS NOT NULL
