-- Wanted-from time of each hold.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT id AS hold_id, patron_record_id, placed_gmt, delay_days,
       placed_gmt + to_days(coalesce(delay_days, 0)) AS not_wanted_before,
       coalesce(delay_days > 0 AND placed_gmt + to_days(coalesce(delay_days, 0)) < TIMESTAMP '2026-01-01 00:00:00', false) AS past_not_wanted_before
FROM (SELECT DISTINCT * FROM hold_requests) h
