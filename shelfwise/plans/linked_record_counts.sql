-- Holds, copies and volumes per held title.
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
SELECT e.title_id, e.record_type_code, 'b' || m.record_num || 'a' AS bib_num, count(*)::BIGINT AS hold_count,
       coalesce(any_value(ic.n), 0)::BIGINT AS linked_copies, coalesce(any_value(vc.n), 0)::BIGINT AS linked_volumes
FROM eh e LEFT JOIN record_metadata m ON m.id = e.title_id
LEFT JOIN (SELECT bib_record_id, count(*) AS n FROM item_records GROUP BY 1) ic ON ic.bib_record_id = e.title_id
LEFT JOIN (SELECT bib_record_id, count(DISTINCT volume_record_id) AS n FROM volume_links GROUP BY 1) vc ON vc.bib_record_id = e.title_id
WHERE e.title_id IS NOT NULL GROUP BY e.title_id, e.record_type_code, m.record_num
