-- Aged holds split by outreach pickup.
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
                    WHERE b.record_id = t.title_id AND b.cataloging_date_gmt IS NULL)),
hw AS (
  SELECT eh.*, eh.placed_gmt + to_days(coalesce(eh.delay_days, 0)) AS wanted_from FROM eh),
hage AS (
  SELECT hw.*, (CASE WHEN wanted_from <= TIMESTAMP '2026-01-01 00:00:00'
              THEN round(epoch(age(TIMESTAMP '2026-01-01 00:00:00', wanted_from)) / 86400.0)
              ELSE -round(epoch(age(wanted_from, TIMESTAMP '2026-01-01 00:00:00')) / 86400.0) END)::INTEGER AS age_days
  FROM hw),
split AS (
  SELECT record_id,
         count(*) FILTER (WHERE age_days >= 90 AND pickup_location_code = 'os')::BIGINT AS over_90_os,
         count(*) FILTER (WHERE age_days >= 90 AND pickup_location_code <> 'os')::BIGINT AS over_90_not_os
  FROM hage GROUP BY record_id)
SELECT * FROM split
