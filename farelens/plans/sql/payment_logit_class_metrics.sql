-- Accuracy and class-share-weighted F1, precision and recall over all complete trips.
-- The payment classifier is fitted by thirty Newton steps from zero, with no regularisation.
WITH RECURSIVE complete AS (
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
train AS (
  SELECT fleet, total_amount AS x, CAST(payment_type = 2 AS DOUBLE) AS y, count(*) AS w
  FROM complete WHERE payment_type IN (1, 2) GROUP BY ALL
), newton(fleet, it, b0, b1) AS (
  SELECT DISTINCT fleet, 0, 0.0::DOUBLE, 0.0::DOUBLE FROM train
  UNION ALL
  SELECT fleet, it + 1,
         b0 + (h11 * g0 - h01 * g1) / (h00 * h11 - h01 * h01),
         b1 + (h00 * g1 - h01 * g0) / (h00 * h11 - h01 * h01)
  FROM (
    SELECT n.fleet, n.it, n.b0, n.b1,
           sum(t.w * (t.y - 1 / (1 + exp(-(n.b0 + n.b1 * t.x))))) AS g0,
           sum(t.w * (t.y - 1 / (1 + exp(-(n.b0 + n.b1 * t.x)))) * t.x) AS g1,
           sum(t.w * 1 / (1 + exp(-(n.b0 + n.b1 * t.x))) * (1 - 1 / (1 + exp(-(n.b0 + n.b1 * t.x))))) AS h00,
           sum(t.w * 1 / (1 + exp(-(n.b0 + n.b1 * t.x))) * (1 - 1 / (1 + exp(-(n.b0 + n.b1 * t.x)))) * t.x) AS h01,
           sum(t.w * 1 / (1 + exp(-(n.b0 + n.b1 * t.x))) * (1 - 1 / (1 + exp(-(n.b0 + n.b1 * t.x)))) * t.x * t.x) AS h11
    FROM newton AS n JOIN train AS t ON t.fleet = n.fleet
    WHERE n.it < 30
    GROUP BY n.fleet, n.it, n.b0, n.b1
  ) AS s
), fit AS (
  SELECT n.fleet, n.b0, n.b1, c.n_type1, c.n_type2
  FROM newton AS n
  JOIN (SELECT fleet, sum(w) FILTER (WHERE y = 0) AS n_type1, sum(w) FILTER (WHERE y = 1) AS n_type2
        FROM train GROUP BY fleet) AS c ON c.fleet = n.fleet
  WHERE n.it = 30
), scored AS (
  SELECT c.*, 1 / (1 + exp(-(f.b0 + f.b1 * c.total_amount))) AS p_type2
  FROM complete AS c JOIN fit AS f ON f.fleet = c.fleet
),
conf AS (
  SELECT fleet, payment_type AS t, CASE WHEN p_type2 > 0.5 THEN 2 ELSE 1 END AS pr, count(*) AS n
  FROM scored GROUP BY ALL
), truth AS (
  SELECT fleet, t AS cls, sum(n) AS true_n, coalesce(sum(n) FILTER (WHERE t = pr), 0) AS tp FROM conf GROUP BY fleet, t
), pred AS (
  SELECT fleet, pr AS cls, sum(n) AS pred_n FROM conf GROUP BY fleet, pr
), per_class AS (
  SELECT t.fleet, t.true_n, t.tp,
         CASE WHEN coalesce(p.pred_n, 0) > 0 THEN t.tp / p.pred_n ELSE 0 END AS prec,
         t.tp / t.true_n AS rec
  FROM truth AS t LEFT JOIN pred AS p ON p.fleet = t.fleet AND p.cls = t.cls
), metrics AS (
  SELECT fleet, sum(true_n) AS n, sum(tp) / sum(true_n) AS accuracy,
         sum(true_n * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END) / sum(true_n) AS weighted_f1,
         sum(true_n * prec) / sum(true_n) AS weighted_precision,
         sum(true_n * rec) / sum(true_n) AS weighted_recall
  FROM per_class GROUP BY fleet
)
SELECT fleet, CAST(n AS BIGINT) AS n, accuracy, weighted_f1, weighted_precision, weighted_recall FROM metrics
