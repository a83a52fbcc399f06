-- Class balance and in-sample exact AUC and accuracy of each green vintage's payment model.
-- Each vintage's model is fitted by thirty Newton steps from zero, with no regularisation;
-- the 3x3 Newton system is solved by cofactors.
WITH RECURSIVE rows AS (
  SELECT 2015 AS vintage, Trip_distance AS x1, CAST(Passenger_count AS DOUBLE) AS x2, Payment_type AS payment_type
  FROM green_2015
  UNION ALL
  SELECT vintage, trip_distance, passenger_count, payment_type FROM green_trips
), train AS (
  SELECT vintage, x1, x2, CAST(payment_type = 2 AS DOUBLE) AS y, count(*) AS w
  FROM rows
  WHERE payment_type IN (1, 2) AND x1 IS NOT NULL AND NOT isnan(x1) AND x2 IS NOT NULL
  GROUP BY ALL
), newton(vintage, it, b0, b1, b2) AS (
  SELECT DISTINCT vintage, 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM train
  UNION ALL
  SELECT vintage, it + 1,
         b0 + ((d * f - e * e) * g0 + (c * e - b * f) * g1 + (b * e - c * d) * g2) / det,
         b1 + ((c * e - b * f) * g0 + (a * f - c * c) * g1 + (b * c - a * e) * g2) / det,
         b2 + ((b * e - c * d) * g0 + (b * c - a * e) * g1 + (a * d - b * b) * g2) / det
  FROM (
    SELECT *, a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d) AS det
    FROM (
      SELECT n.vintage, n.it, n.b0, n.b1, n.b2,
             sum(t.w * (t.y - 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2))))) AS g0,
             sum(t.w * (t.y - 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2)))) * t.x1) AS g1,
             sum(t.w * (t.y - 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2)))) * t.x2) AS g2,
             sum(t.w * 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2))) * (1 - 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2))))) AS a,
             sum(t.w * 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2))) * (1 - 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2)))) * t.x1) AS b,
             sum(t.w * 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2))) * (1 - 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2)))) * t.x2) AS c,
             sum(t.w * 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2))) * (1 - 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2)))) * t.x1 * t.x1) AS d,
             sum(t.w * 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2))) * (1 - 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2)))) * t.x1 * t.x2) AS e,
             sum(t.w * 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2))) * (1 - 1 / (1 + exp(-(n.b0 + n.b1 * t.x1 + n.b2 * t.x2)))) * t.x2 * t.x2) AS f
      FROM newton AS n JOIN train AS t ON t.vintage = n.vintage
      WHERE n.it < 30
      GROUP BY n.vintage, n.it, n.b0, n.b1, n.b2
    ) AS sums
  ) AS s
), fit AS (
  SELECT n.vintage, n.b0, n.b1, n.b2, c.n_type1, c.n_type2
  FROM newton AS n
  JOIN (SELECT vintage, sum(w) FILTER (WHERE y = 0) AS n_type1, sum(w) FILTER (WHERE y = 1) AS n_type2
        FROM train GROUP BY vintage) AS c ON c.vintage = n.vintage
  WHERE n.it = 30
),
scored AS (
  SELECT t.vintage, t.y, t.w, 1 / (1 + exp(-(f.b0 + f.b1 * t.x1 + f.b2 * t.x2))) AS p FROM train AS t JOIN fit AS f USING (vintage)
), by_score AS (
  SELECT vintage, p, sum(w) FILTER (WHERE y = 1) AS pos, sum(w) FILTER (WHERE y = 0) AS neg FROM scored GROUP BY vintage, p
), auc AS (
  SELECT vintage, sum(coalesce(pos, 0) * (coalesce(neg_below, 0) + 0.5 * coalesce(neg, 0))) / (sum(pos) * sum(neg)) AS auc
  FROM (SELECT *, sum(neg) OVER (PARTITION BY vintage ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below
        FROM by_score) AS r
  GROUP BY vintage
), accuracy AS (
  SELECT vintage, sum(w * CAST((p > 0.5) = (y = 1) AS DOUBLE)) / sum(w) AS accuracy FROM scored GROUP BY vintage
)
SELECT CAST(f.vintage AS INTEGER) AS vintage, CAST(f.n_type1 AS BIGINT) AS n_type1, CAST(f.n_type2 AS BIGINT) AS n_type2,
       a.auc, c.accuracy
FROM fit AS f LEFT JOIN auc AS a USING (vintage) LEFT JOIN accuracy AS c USING (vintage)
