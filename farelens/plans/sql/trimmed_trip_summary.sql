-- Exact summaries of passengers and distance inside the distance-model bounds.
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
kept AS (
  SELECT fleet, CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance FROM complete
  WHERE passenger_count > 0 AND passenger_count < 100 AND trip_distance > 0 AND trip_distance < 100
), long AS (
  SELECT fleet, 'passenger_count' AS column_name, passenger_count AS v FROM kept
  UNION ALL SELECT fleet, 'trip_distance', trip_distance FROM kept
)
SELECT fleet, column_name, CAST(count(v) AS BIGINT) AS n, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY fleet, column_name
