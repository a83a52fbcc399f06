-- In-sample RMSE and R-squared of each vintage's tip model.
WITH card AS (
  SELECT 2009 AS vintage, Tip_Amt AS y, Trip_Distance AS x1, CAST(Passenger_Count AS DOUBLE) AS x2
  FROM yellow_2009 WHERE Payment_Type = 'CREDIT'
  UNION ALL SELECT 2011, tip_amount, trip_distance, passenger_count FROM yellow_2011 WHERE payment_type = 'CRD'
  UNION ALL SELECT vintage, tip_amount, trip_distance, passenger_count FROM yellow_trips WHERE payment_type = 1
), train AS (
  SELECT * FROM card
  WHERE y IS NOT NULL AND NOT isnan(y) AND x1 IS NOT NULL AND NOT isnan(x1) AND x2 IS NOT NULL
), moments AS (
  SELECT vintage, count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
         var_samp(x1) AS c11, var_samp(x2) AS c22, covar_samp(x1, x2) AS c12,
         covar_samp(x1, y) AS c1y, covar_samp(x2, y) AS c2y
  FROM train GROUP BY vintage
), fit AS (
  SELECT vintage, n,
         (c22 * c1y - c12 * c2y) / (c11 * c22 - c12 * c12) AS b1,
         (c11 * c2y - c12 * c1y) / (c11 * c22 - c12 * c12) AS b2,
         my - m1 * (c22 * c1y - c12 * c2y) / (c11 * c22 - c12 * c12)
            - m2 * (c11 * c2y - c12 * c1y) / (c11 * c22 - c12 * c12) AS b0
  FROM moments
)
SELECT CAST(t.vintage AS INTEGER) AS vintage, CAST(count(*) AS BIGINT) AS n,
       sqrt(avg(power(t.y - (f.b0 + f.b1 * t.x1 + f.b2 * t.x2), 2))) AS rmse,
       CASE WHEN var_pop(t.y) > 0
            THEN 1 - sum(power(t.y - (f.b0 + f.b1 * t.x1 + f.b2 * t.x2), 2)) / (var_pop(t.y) * count(*)) END AS r2
FROM train AS t JOIN fit AS f ON f.vintage = t.vintage
GROUP BY t.vintage
