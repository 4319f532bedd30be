-- Placed, closed and open holds per pickup location and day.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH every_hold AS (
  SELECT DISTINCT id, record_id, placed_gmt, delay_days, pickup_location_code, closed_gmt, close_code
  FROM hold_history
  UNION ALL
  SELECT DISTINCT id, record_id, placed_gmt, delay_days, pickup_location_code, NULL, NULL
  FROM hold_requests WHERE id NOT IN (SELECT id FROM hold_history)),

spans AS (
  SELECT pickup_location_code, placed_gmt::DATE AS placed_on, closed_gmt::DATE AS closed_on
  FROM (SELECT * REPLACE (CASE WHEN closed_gmt < placed_gmt THEN placed_gmt ELSE closed_gmt END AS closed_gmt)
        FROM every_hold) h),
grid AS (
  SELECT pickup_location_code, unnest(generate_series(min(placed_on), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
  FROM spans GROUP BY pickup_location_code),
placed AS (SELECT pickup_location_code, placed_on AS day, count(*) AS n FROM spans GROUP BY ALL),
closed AS (
  SELECT pickup_location_code, closed_on AS day, count(*) AS n FROM spans WHERE closed_on IS NOT NULL GROUP BY ALL),
daily AS (
  SELECT g.pickup_location_code, g.day, coalesce(p.n, 0)::BIGINT AS placed, coalesce(c.n, 0)::BIGINT AS closed
  FROM grid g
  LEFT JOIN placed p ON p.day = g.day AND p.pickup_location_code IS NOT DISTINCT FROM g.pickup_location_code
  LEFT JOIN closed c ON c.day = g.day AND c.pickup_location_code IS NOT DISTINCT FROM g.pickup_location_code)
SELECT *, (sum(placed - closed) OVER (PARTITION BY pickup_location_code ORDER BY day))::BIGINT AS open_at_end
FROM daily
