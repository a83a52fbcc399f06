-- Exact min, quartiles, mean, max and missing count over all trips of each fleet.
WITH trips AS (
  SELECT 'green' AS fleet, passenger_count, trip_distance, total_amount FROM green_trips
  UNION ALL SELECT 'yellow', passenger_count, trip_distance, total_amount FROM yellow_trips
), long AS (
  SELECT fleet, 'passenger_count' AS column_name, CAST(passenger_count AS DOUBLE) AS v FROM trips
  UNION ALL SELECT fleet, 'trip_distance', trip_distance FROM trips
  UNION ALL SELECT fleet, 'total_amount', total_amount FROM trips
), clean AS (
  SELECT fleet, column_name, CASE WHEN NOT isnan(v) THEN v END AS v FROM long
)
SELECT fleet, column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS missing
FROM clean GROUP BY fleet, column_name
