-- RMSE over every complete trip of the two trimmed least-squares models.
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
fits AS (
  SELECT fleet, 'distance' AS model,
         regr_intercept(trip_distance, passenger_count) FILTER (WHERE passenger_count > 0 AND passenger_count < 100 AND trip_distance > 0 AND trip_distance < 100) AS b0,
         regr_slope(trip_distance, passenger_count) FILTER (WHERE passenger_count > 0 AND passenger_count < 100 AND trip_distance > 0 AND trip_distance < 100) AS b1,
         count(*) FILTER (WHERE passenger_count > 0 AND passenger_count < 100 AND trip_distance > 0 AND trip_distance < 100) AS n_fit
  FROM complete GROUP BY fleet
  UNION ALL
  SELECT fleet, 'total',
         regr_intercept(total_amount, passenger_count) FILTER (WHERE passenger_count > 0 AND passenger_count < 10 AND total_amount > 0 AND total_amount < 500),
         regr_slope(total_amount, passenger_count) FILTER (WHERE passenger_count > 0 AND passenger_count < 10 AND total_amount > 0 AND total_amount < 500),
         count(*) FILTER (WHERE passenger_count > 0 AND passenger_count < 10 AND total_amount > 0 AND total_amount < 500)
  FROM complete GROUP BY fleet
)
SELECT f.fleet, f.model, CAST(f.n_fit AS BIGINT) AS n_fit, CAST(count(*) AS BIGINT) AS n_eval,
       sqrt(avg(power(CASE WHEN f.model = 'distance' THEN c.trip_distance ELSE c.total_amount END
                      - (f.b0 + f.b1 * c.passenger_count), 2))) AS rmse
FROM fits AS f JOIN complete AS c ON c.fleet = f.fleet
GROUP BY f.fleet, f.model, f.n_fit
