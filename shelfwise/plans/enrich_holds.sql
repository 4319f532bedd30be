-- Eligible holds with record number and patron details.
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
SELECT eh.hold_id, eh.record_id, eh.record_type_code, m.record_num, eh.title_id, eh.patron_record_id,
       eh.placed_gmt, eh.delay_days, eh.pickup_location_code, h.expires_gmt, h.note,
       p.ptype_code AS patron_ptype_code, p.home_library_code AS patron_home_library_code,
       p.expiration_date_gmt AS patron_expiration_date_gmt,
       p.block_until_date_gmt AS patron_block_until_date_gmt, p.owed_amt AS patron_owed_amt,
       p.activity_gmt AS patron_activity_gmt
FROM eh JOIN record_metadata m ON m.id = eh.record_id
JOIN (SELECT DISTINCT id, expires_gmt, note FROM hold_requests) h ON h.id = eh.hold_id
LEFT JOIN patron_records p ON p.record_id = eh.patron_record_id
