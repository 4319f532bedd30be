-- Distinct holds per hour of placement and pickup location.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT date_trunc('hour', placed_gmt) AS window_start, pickup_location_code, count(DISTINCT id)::BIGINT AS holds
FROM hold_requests GROUP BY 1, 2
