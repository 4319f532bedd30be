-- Counted and eligible holds per reportable target.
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
ahc AS (
  SELECT eh.record_id, any_value(eh.record_type_code) AS record_type_code,
         any_value(eh.title_id) AS title_id, any_value(b.bcode2) AS bcode2,
         count(*) FILTER (WHERE eh.ptype_code IN (0,1,2,3,5,6,10,11,12,15,22,30,31,32,40,41,196))::BIGINT AS count_active_holds,
         count(*)::BIGINT AS count_eligible_holds
  FROM eh JOIN bib_records b ON b.record_id = eh.title_id
  WHERE b.bcode2 IS NOT NULL AND b.bcode2 NOT IN ('s', 'n')
  GROUP BY eh.record_id)
SELECT * FROM ahc
