-- Complete trips kept and dropped by each outlier preset (strict bounds).
WITH complete AS (
  SELECT * FROM (
    SELECT 'green' AS fleet, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
    FROM green_trips
    UNION ALL
    SELECT 'yellow' AS fleet, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
    FROM yellow_trips
  ) AS t
  WHERE passenger_count IS NOT NULL AND payment_type IS NOT NULL
    AND coalesce(NOT isnan(trip_distance), false) AND coalesce(NOT isnan(fare_amount), false)
    AND coalesce(NOT isnan(tip_amount), false) AND coalesce(NOT isnan(total_amount), false)
),
flags AS (
  SELECT fleet,
         passenger_count > 0 AND passenger_count < 10 AND trip_distance > 0 AND trip_distance < 100 AS scatter,
         passenger_count > 0 AND passenger_count < 100 AND trip_distance > 0 AND trip_distance < 100 AS distance_model,
         passenger_count > 0 AND passenger_count < 10 AND total_amount > 0 AND total_amount < 500 AS total_model
  FROM complete
), counted AS (
  SELECT fleet, 'scatter' AS preset, count(*) AS complete, count(*) FILTER (WHERE scatter) AS kept FROM flags GROUP BY fleet
  UNION ALL
  SELECT fleet, 'distance_model', count(*), count(*) FILTER (WHERE distance_model) FROM flags GROUP BY fleet
  UNION ALL
  SELECT fleet, 'total_model', count(*), count(*) FILTER (WHERE total_model) FROM flags GROUP BY fleet
)
SELECT fleet, preset, CAST(complete AS BIGINT) AS complete, CAST(kept AS BIGINT) AS kept,
       CAST(complete - kept AS BIGINT) AS dropped
FROM counted
