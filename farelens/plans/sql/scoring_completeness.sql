-- Rows, rows that will get a null prediction, and repeated IDs per scoring vintage.
WITH scoring AS (
  SELECT 'yellow' AS fleet, ID, vintage, trip_distance, passenger_count FROM yellow_scoring
  UNION ALL SELECT 'green', ID, vintage, trip_distance, passenger_count FROM green_scoring
), repeated AS (
  SELECT fleet, ID FROM scoring GROUP BY fleet, ID HAVING count(*) > 1
), repeated_per_vintage AS (
  SELECT s.fleet, s.vintage, count(DISTINCT s.ID) AS repeated_ids
  FROM scoring AS s JOIN repeated AS r ON s.fleet = r.fleet AND s.ID = r.ID
  GROUP BY s.fleet, s.vintage
), volume AS (
  SELECT fleet, vintage, count(*) AS rows,
         count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance) OR passenger_count IS NULL) AS incomplete
  FROM scoring GROUP BY fleet, vintage
)
SELECT v.fleet, CAST(v.vintage AS INTEGER) AS vintage, CAST(v.rows AS BIGINT) AS rows,
       CAST(v.incomplete AS BIGINT) AS incomplete, CAST(coalesce(r.repeated_ids, 0) AS BIGINT) AS repeated_ids
FROM volume AS v LEFT JOIN repeated_per_vintage AS r ON v.fleet = r.fleet AND v.vintage = r.vintage
