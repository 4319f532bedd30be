-- Pickups per location and day against the median of the same weekday nearby.
-- DuckDB dialect over the source tables.
WITH picked AS (
  SELECT DISTINCT id, pickup_location_code, closed_gmt::DATE AS day FROM hold_history WHERE close_code = 'f'),
grid AS (
  SELECT pickup_location_code, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
  FROM picked GROUP BY pickup_location_code),
counts AS (
  SELECT g.pickup_location_code, g.day, count(p.id) AS pickups
  FROM grid g LEFT JOIN picked p
    ON p.day = g.day AND p.pickup_location_code IS NOT DISTINCT FROM g.pickup_location_code
  GROUP BY ALL),
expected AS (
  SELECT c.pickup_location_code, c.day, any_value(c.pickups) AS pickups, median(o.pickups) AS expected
  FROM counts c LEFT JOIN counts o
    ON o.pickup_location_code IS NOT DISTINCT FROM c.pickup_location_code AND o.day <> c.day
    AND abs(o.day - c.day) <= 56 AND abs(o.day - c.day) % 7 = 0
  GROUP BY c.pickup_location_code, c.day),
spread AS (
  SELECT pickup_location_code, median(abs(pickups - expected)) AS spread FROM expected GROUP BY pickup_location_code)
SELECT e.pickup_location_code, e.day, e.pickups, e.expected, s.spread,
       coalesce(abs(e.pickups - e.expected) > 7 * greatest(s.spread, 1), false) AS is_unusual
FROM expected e JOIN spread s ON s.pickup_location_code IS NOT DISTINCT FROM e.pickup_location_code
