-- The fields that each load adds or retypes, and the refresh that follows.
WITH documents AS (
    SELECT *,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM web_landing
),
fields AS (
    SELECT load_no, field.key AS name,
           CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'NUMBER' ELSE field.type END AS json_type
    FROM documents, json_each(doc) AS field
    WHERE field.type <> 'NULL'
),
first_seen AS (
    SELECT name, min(load_no) AS type_since, min(min(load_no)) OVER (PARTITION BY name) AS field_since
    FROM fields
    GROUP BY name, json_type
),
loads AS (
    SELECT load_no, count(doc) AS own_rows,
           (SELECT count(DISTINCT name) FROM first_seen WHERE field_since = load_no)::INT AS added_fields,
           (SELECT count(DISTINCT name) FROM first_seen WHERE type_since = load_no AND field_since < load_no)::INT
               AS retyped_fields,
           (sum(count(doc)) OVER (ORDER BY load_no))::BIGINT AS view_rows,
           row_number() OVER (ORDER BY load_no) = 1 AS is_first
    FROM documents
    GROUP BY load_no
)
SELECT load_no, added_fields, retyped_fields, IF(is_first OR retyped_fields > 0, 'full', 'incremental') AS refresh_mode,
       IF(refresh_mode = 'full', view_rows, own_rows) AS processed_rows, view_rows
FROM loads
