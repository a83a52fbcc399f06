-- Complete trips of both fleets: the six study columns all neither null nor NaN.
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
SELECT fleet, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
FROM complete
