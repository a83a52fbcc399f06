-- In-sample exact AUC of the payment classifier over complete card and cash trips, ties counting half.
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
auc AS (
  SELECT fleet, sum(pos * (coalesce(neg_below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc
  FROM (
    SELECT fleet, p_type2, pos, neg,
           sum(neg) OVER (PARTITION BY fleet ORDER BY p_type2 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below
    FROM (SELECT fleet, p_type2, count(*) FILTER (WHERE payment_type = 2) AS pos,
                 count(*) FILTER (WHERE payment_type = 1) AS neg
          FROM scored WHERE payment_type IN (1, 2) GROUP BY fleet, p_type2) AS d
  ) AS r GROUP BY fleet
)
SELECT f.fleet, CAST(f.n_type1 AS BIGINT) AS n_type1, CAST(f.n_type2 AS BIGINT) AS n_type2, a.auc
FROM fit AS f LEFT JOIN auc AS a ON a.fleet = f.fleet
