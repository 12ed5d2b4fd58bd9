-- Hourly statistics over the first delivery of each usable reading.
WITH firsts AS (
    SELECT * FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY load_no) = 1
),
cleaned AS (
    SELECT * REPLACE (
        translate(trim(metric, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS metric,
        try_cast(trim(reading, ' ') AS DECIMAL(12, 3)) AS reading)
    FROM firsts
    WHERE sensor_id IS NOT NULL AND read_at IS NOT NULL AND trim(metric, ' ') <> ''
      AND regexp_full_match(trim(reading, ' '), '-?[0-9]{1,9}(\.[0-9]{1,3})?')
)
SELECT sensor_id, metric, date_trunc('hour', read_at) AS hour_start, count(*) AS readings,
       min(reading)::DOUBLE AS min_value, max(reading)::DOUBLE AS max_value,
       sum(reading)::DOUBLE / count(*) AS mean_value
FROM cleaned
GROUP BY sensor_id, metric, hour_start
