-- Closed holds per day and outcome, with their waits.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT closed_gmt::DATE AS closed_date, close_code, count(*)::BIGINT AS holds,
       avg(wait) AS mean_wait_days, median(wait) AS median_wait_days
FROM (SELECT *, greatest(0, epoch_us(closed_gmt) - epoch_us(placed_gmt + to_days(coalesce(delay_days, 0))))
                / 86400000000.0 AS wait
      FROM (SELECT DISTINCT * FROM hold_history) d) w
GROUP BY ALL
