-- Complete trips per passengers and one-mile distance band inside the scatter bounds.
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
)
SELECT fleet, passenger_count, floor(trip_distance) AS distance_from, CAST(count(*) AS BIGINT) AS n
FROM complete
WHERE passenger_count > 0 AND passenger_count < 10 AND trip_distance > 0 AND trip_distance < 100
GROUP BY fleet, passenger_count, floor(trip_distance)
