-- Pearson matrix of passengers, distance and total over complete trips.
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
m AS (
  SELECT fleet,
         var_samp(passenger_count) AS vp, var_samp(trip_distance) AS vd, var_samp(total_amount) AS vt,
         covar_samp(passenger_count, trip_distance) AS cpd,
         covar_samp(passenger_count, total_amount) AS cpt,
         covar_samp(trip_distance, total_amount) AS cdt
  FROM complete GROUP BY fleet
), pairs AS (
  SELECT fleet, 'passenger_count' AS col_a, 'passenger_count' AS col_b, CASE WHEN vp > 0 THEN 1.0 END AS corr FROM m
  UNION ALL SELECT fleet, 'trip_distance', 'trip_distance', CASE WHEN vd > 0 THEN 1.0 END FROM m
  UNION ALL SELECT fleet, 'total_amount', 'total_amount', CASE WHEN vt > 0 THEN 1.0 END FROM m
  UNION ALL SELECT fleet, 'passenger_count', 'trip_distance', CASE WHEN vp * vd > 0 THEN cpd / sqrt(vp * vd) END FROM m
  UNION ALL SELECT fleet, 'trip_distance', 'passenger_count', CASE WHEN vp * vd > 0 THEN cpd / sqrt(vp * vd) END FROM m
  UNION ALL SELECT fleet, 'passenger_count', 'total_amount', CASE WHEN vp * vt > 0 THEN cpt / sqrt(vp * vt) END FROM m
  UNION ALL SELECT fleet, 'total_amount', 'passenger_count', CASE WHEN vp * vt > 0 THEN cpt / sqrt(vp * vt) END FROM m
  UNION ALL SELECT fleet, 'trip_distance', 'total_amount', CASE WHEN vd * vt > 0 THEN cdt / sqrt(vd * vt) END FROM m
  UNION ALL SELECT fleet, 'total_amount', 'trip_distance', CASE WHEN vd * vt > 0 THEN cdt / sqrt(vd * vt) END FROM m
)
SELECT fleet, col_a, col_b, CAST(corr AS DOUBLE) AS corr FROM pairs
