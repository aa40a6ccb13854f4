-- Rows, late rows and the largest whole-second delay per dataset and UTC observation day.
SELECT dataset_id, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(observed_at) > 86400000000) AS n_late,
       max(CAST(floor((epoch_us(loaded_at) - epoch_us(observed_at)) / 1000000.0) AS BIGINT))
         AS max_delay_seconds
FROM point_rows GROUP BY ALL
