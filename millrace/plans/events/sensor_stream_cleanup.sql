-- The usable readings, cleaned and renamed.
WITH cleaned AS (
    SELECT * REPLACE (
        translate(trim(metric, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS metric,
        try_cast(trim(reading, ' ') AS DECIMAL(12, 3)) AS reading)
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND read_at IS NOT NULL AND trim(metric, ' ') <> ''
      AND regexp_full_match(trim(reading, ' '), '-?[0-9]{1,9}(\.[0-9]{1,3})?')
)
SELECT reading_id, sensor_id AS device_id, store_id, metric, reading AS measured_value,
       read_at AS measured_at FROM cleaned
