-- Open, active and aged holds per target at each past month end.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH every_hold AS (
  SELECT DISTINCT id, record_id, patron_record_id, placed_gmt, delay_days, closed_gmt FROM hold_history
  UNION ALL
  SELECT DISTINCT id, record_id, patron_record_id, placed_gmt, delay_days, NULL
  FROM hold_requests WHERE id NOT IN (SELECT id FROM hold_history)),
months AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(placed_gmt)) FROM every_hold),
                                TIMESTAMP '2026-01-01 00:00:00', INTERVAL 1 MONTH))::TIMESTAMP AS m)
SELECT (m - INTERVAL 1 DAY)::DATE AS month_end, h.record_id, count(*) AS open_holds,
       count(*) FILTER (p.ptype_code IN (0,1,2,3,5,6,10,11,12,15,22,30,31,32,40,41,196)) AS active_holds,
       count(*) FILTER (h.placed_gmt + to_days(coalesce(h.delay_days, 0)) <= m
                        AND round(epoch(age(m, h.placed_gmt + to_days(coalesce(h.delay_days, 0)))) / 86400.0) >= 90)
         AS aged_holds
FROM months JOIN every_hold h
  ON h.placed_gmt < m AND (h.closed_gmt IS NULL OR (h.closed_gmt >= m AND h.closed_gmt >= h.placed_gmt))
JOIN record_metadata r ON r.id = h.record_id AND r.record_type_code IN ('b', 'j')
LEFT JOIN patron_records p ON p.record_id = h.patron_record_id
GROUP BY m, h.record_id
