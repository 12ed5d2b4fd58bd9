-- Each field that ever has a value: since when, and in how many objects.
WITH lines AS (
    SELECT load_no, regexp_replace(payload, '[\r\n]', ' ', 'g') AS payload FROM web_landing
),
documents AS (
    SELECT *,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM lines
)
SELECT field.key AS column_name, min(load_no) AS first_load, count(*) AS filled_rows,
       (SELECT count(doc) FROM documents) - count(*) AS null_rows
FROM documents, json_each(doc) AS field
WHERE field.type <> 'NULL'
GROUP BY field.key
