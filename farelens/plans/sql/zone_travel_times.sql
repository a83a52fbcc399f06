WITH rides AS (
  SELECT PULocationID, DOLocationID, pickup_datetime AS pickup, dropoff_datetime AS dropoff FROM fhv_trips
  UNION ALL SELECT PULocationID, DOLocationID, tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
  UNION ALL SELECT PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
)
SELECT PULocationID, DOLocationID, count(*) AS n,
       quantile_cont((epoch_us(dropoff) - epoch_us(pickup))::DOUBLE / 60000000, 0.5) AS median_minutes,
       quantile_cont((epoch_us(dropoff) - epoch_us(pickup))::DOUBLE / 60000000, 0.9) AS p90_minutes
FROM rides
WHERE dropoff > pickup
GROUP BY ALL
