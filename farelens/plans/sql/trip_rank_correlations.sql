WITH complete AS (
  SELECT 'green' AS fleet, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type FROM green_trips
  UNION ALL
  SELECT 'yellow', passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type FROM yellow_trips
),
kept AS (
  SELECT fleet, passenger_count::DOUBLE + 0.0 AS p, trip_distance + 0.0 AS d, total_amount + 0.0 AS t
  FROM complete
  WHERE passenger_count IS NOT NULL AND payment_type IS NOT NULL AND NOT isnan(trip_distance) AND NOT isnan(fare_amount)
    AND NOT isnan(tip_amount) AND NOT isnan(total_amount)
),
ranked AS (
  SELECT fleet,
         rank() OVER (PARTITION BY fleet ORDER BY p) + (count(*) OVER (PARTITION BY fleet, p) - 1) / 2 AS p,
         rank() OVER (PARTITION BY fleet ORDER BY d) + (count(*) OVER (PARTITION BY fleet, d) - 1) / 2 AS d,
         rank() OVER (PARTITION BY fleet ORDER BY t) + (count(*) OVER (PARTITION BY fleet, t) - 1) / 2 AS t
  FROM kept
),
long AS (
  SELECT fleet, unnest([
    {'a': 'passenger_count', 'b': 'trip_distance', 'c': corr(p, d)}, {'a': 'passenger_count', 'b': 'total_amount', 'c': corr(p, t)},
    {'a': 'trip_distance', 'b': 'total_amount', 'c': corr(d, t)}, {'a': 'passenger_count', 'b': 'passenger_count', 'c': corr(p, p)},
    {'a': 'trip_distance', 'b': 'trip_distance', 'c': corr(d, d)}, {'a': 'total_amount', 'b': 'total_amount', 'c': corr(t, t)}]) AS pair
  FROM ranked GROUP BY fleet
)
SELECT fleet, pair.a AS col_a, pair.b AS col_b, pair.c AS rank_corr FROM long
UNION ALL
SELECT fleet, pair.b, pair.a, pair.c FROM long WHERE pair.a <> pair.b
