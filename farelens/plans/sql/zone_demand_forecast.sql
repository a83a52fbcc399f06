WITH rides AS (
  SELECT PULocationID, date_trunc('hour', pickup_datetime::TIMESTAMP) AS hour
  FROM fhv_trips
  WHERE pickup_datetime::TIMESTAMP >= TIMESTAMP '2019-06-03' AND pickup_datetime::TIMESTAMP < TIMESTAMP '2019-07-01'
),
grid AS (
  SELECT PULocationID, hour
  FROM (SELECT DISTINCT PULocationID FROM rides),
       range(TIMESTAMP '2019-06-24', TIMESTAMP '2019-07-01', INTERVAL 1 HOUR) AS hours(hour)
),
counts AS (SELECT PULocationID, hour, count(*) AS n FROM rides GROUP BY ALL)
SELECT g.PULocationID, g.hour,
       (coalesce(a.n, 0) + coalesce(b.n, 0) + coalesce(c.n, 0)) / 3.0::DOUBLE AS forecast, coalesce(now.n, 0) AS rides
FROM grid g
LEFT JOIN counts now ON now.PULocationID = g.PULocationID AND now.hour = g.hour
LEFT JOIN counts a ON a.PULocationID = g.PULocationID AND a.hour = g.hour - INTERVAL 7 DAY
LEFT JOIN counts b ON b.PULocationID = g.PULocationID AND b.hour = g.hour - INTERVAL 14 DAY
LEFT JOIN counts c ON c.PULocationID = g.PULocationID AND c.hour = g.hour - INTERVAL 21 DAY
