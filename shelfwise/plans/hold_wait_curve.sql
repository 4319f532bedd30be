-- Kaplan-Meier share of holds still waiting, per material code.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH every_hold AS (
  SELECT DISTINCT id, record_id, placed_gmt, delay_days, pickup_location_code, closed_gmt, close_code
  FROM hold_history
  UNION ALL
  SELECT DISTINCT id, record_id, placed_gmt, delay_days, pickup_location_code, NULL, NULL
  FROM hold_requests WHERE id NOT IN (SELECT id FROM hold_history)),

vt AS (SELECT volume_record_id, min(bib_record_id) AS title_id FROM volume_links GROUP BY volume_record_id),
waits AS (
  SELECT b.bcode2, h.placed_gmt + to_days(coalesce(h.delay_days, 0)) AS since,
         CASE WHEN h.closed_gmt <= TIMESTAMP '2026-01-01 00:00:00' THEN h.closed_gmt
              ELSE TIMESTAMP '2026-01-01 00:00:00' END AS until,
         coalesce(h.close_code = 'f' AND h.closed_gmt <= TIMESTAMP '2026-01-01 00:00:00', false) AS is_fill
  FROM every_hold h JOIN record_metadata m ON m.id = h.record_id AND m.record_type_code IN ('b', 'j')
  LEFT JOIN vt ON vt.volume_record_id = m.id
  LEFT JOIN bib_records b ON b.record_id = CASE WHEN m.record_type_code = 'b' THEN m.id ELSE vt.title_id END),
days AS (
  SELECT bcode2, ((epoch_us(until) - epoch_us(since)) // 86400000000)::INTEGER AS wait_days,
         count(*) AS ended, count(*) FILTER (WHERE is_fill) AS filled
  FROM waits WHERE until >= since GROUP BY ALL),
risk AS (
  SELECT *, (sum(ended) OVER (PARTITION BY bcode2 ORDER BY wait_days DESC))::BIGINT AS at_risk FROM days)
SELECT bcode2, wait_days, at_risk, filled::BIGINT AS filled,
       product(1 - filled / at_risk) OVER (PARTITION BY bcode2 ORDER BY wait_days) AS share_waiting
FROM risk WHERE filled > 0
