-- Weekly placement trend over 26 weeks.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH vt AS (
  SELECT volume_record_id, min(bib_record_id) AS title_id FROM volume_links GROUP BY volume_record_id),
tgt AS (
  SELECT m.id AS record_id, m.record_type_code,
         CASE WHEN m.record_type_code = 'b' THEN m.id ELSE vt.title_id END AS title_id
  FROM record_metadata m LEFT JOIN vt ON vt.volume_record_id = m.id
  WHERE m.record_type_code IN ('b', 'j')),
eh AS (
  SELECT h.id AS hold_id, h.record_id, t.record_type_code, t.title_id, h.patron_record_id,
         p.ptype_code, h.placed_gmt, h.delay_days, h.pickup_location_code
  FROM (SELECT DISTINCT * FROM hold_requests) h
  JOIN tgt t ON t.record_id = h.record_id
  LEFT JOIN patron_records p ON p.record_id = h.patron_record_id
  WHERE h.is_ir = false AND h.is_ill = false AND h.is_frozen = false
    AND NOT EXISTS (SELECT 1 FROM bib_records b
                    WHERE b.record_id = t.title_id AND b.cataloging_date_gmt IS NULL))
SELECT record_id, sum(y) / 26.0 AS mean_per_week,
       (sum(w * y) - 12.5 * sum(y)) / 1462.5 AS slope FROM (
  SELECT record_id, floor(epoch(placed_gmt - (TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 182 DAY)) / (7 * 86400))::BIGINT AS w, count(*) AS y
  FROM eh WHERE placed_gmt >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 182 DAY AND placed_gmt < TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY 1, 2) x GROUP BY record_id
