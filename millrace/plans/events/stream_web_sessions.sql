-- Each visitor's distinct events, split where more than 30 minutes pass.
WITH documents AS (
    SELECT *,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM (SELECT DISTINCT payload FROM web_landing)
),
events AS (
    SELECT *,
           CASE WHEN regexp_full_match(doc ->> '$.ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}')
                     AND left(doc ->> '$.ts', 4) <> '0000'
                THEN try_strptime(doc ->> '$.ts', '%Y-%m-%dT%H:%M:%S.%f') END AS ts,
           CASE WHEN json_type(doc, '$.visitor') = 'VARCHAR' THEN doc ->> '$.visitor' END AS visitor,
           CASE WHEN json_type(doc, '$.action') = 'VARCHAR' THEN doc ->> '$.action' END AS action
    FROM documents
),
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY visitor ORDER BY ts) + INTERVAL 30 MINUTES, true) AS opens
    FROM events
    WHERE visitor IS NOT NULL AND ts IS NOT NULL
),
placed AS (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY visitor ORDER BY ts) AS session_start FROM marked)
SELECT visitor, session_start, max(ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (action = 'checkout') AS checkouts
FROM placed
GROUP BY visitor, session_start
