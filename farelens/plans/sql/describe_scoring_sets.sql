-- Typed describe of ID, distance and passengers per scoring table and vintage.
WITH long AS (
  SELECT 'yellow_scoring' AS source, CAST(vintage AS INTEGER) AS vintage, 'ID' AS column_name, CAST(ID AS DOUBLE) AS v FROM yellow_scoring
  UNION ALL
  SELECT 'yellow_scoring' AS source, CAST(vintage AS INTEGER) AS vintage, 'trip_distance' AS column_name, CAST(trip_distance AS DOUBLE) AS v FROM yellow_scoring
  UNION ALL
  SELECT 'yellow_scoring' AS source, CAST(vintage AS INTEGER) AS vintage, 'passenger_count' AS column_name, CAST(passenger_count AS DOUBLE) AS v FROM yellow_scoring
  UNION ALL
  SELECT 'green_scoring' AS source, CAST(vintage AS INTEGER) AS vintage, 'ID' AS column_name, CAST(ID AS DOUBLE) AS v FROM green_scoring
  UNION ALL
  SELECT 'green_scoring' AS source, CAST(vintage AS INTEGER) AS vintage, 'trip_distance' AS column_name, CAST(trip_distance AS DOUBLE) AS v FROM green_scoring
  UNION ALL
  SELECT 'green_scoring' AS source, CAST(vintage AS INTEGER) AS vintage, 'passenger_count' AS column_name, CAST(passenger_count AS DOUBLE) AS v FROM green_scoring
), clean AS (
  SELECT source, vintage, column_name, CASE WHEN NOT isnan(v) THEN v END AS v FROM long
)
SELECT source, vintage, column_name, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM clean GROUP BY source, vintage, column_name
