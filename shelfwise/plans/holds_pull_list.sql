-- Copies on the shelf for the holds next in line.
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
waiting AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY placed_gmt, hold_id) AS n
  FROM eh WHERE placed_gmt + to_days(coalesce(delay_days, 0)) <= TIMESTAMP '2026-01-01 00:00:00'),
free AS (
  SELECT * FROM item_records i WHERE item_status_code = '-'
    AND NOT EXISTS (SELECT 1 FROM checkouts c WHERE c.item_record_id = i.record_id)),
for_volumes AS (
  SELECT w.hold_id, w.record_id, w.pickup_location_code, f.record_id AS item_record_id, f.barcode, f.location_code
  FROM waiting w
  JOIN (SELECT *, row_number() OVER (PARTITION BY volume_record_id ORDER BY record_id) AS n FROM free) f
    ON f.volume_record_id = w.record_id AND f.n = w.n
  WHERE w.record_type_code = 'j'),
for_titles AS (
  SELECT w.hold_id, w.record_id, w.pickup_location_code, f.record_id AS item_record_id, f.barcode, f.location_code
  FROM waiting w
  JOIN (SELECT *, row_number() OVER (PARTITION BY bib_record_id ORDER BY record_id) AS n FROM free
        WHERE record_id NOT IN (SELECT item_record_id FROM for_volumes)) f
    ON f.bib_record_id = w.record_id AND f.n = w.n
  WHERE w.record_type_code = 'b')
SELECT a.hold_id, a.record_id, a.item_record_id, a.barcode, a.location_code, l.branch_code_num, a.pickup_location_code
FROM (SELECT * FROM for_volumes UNION ALL SELECT * FROM for_titles) a
LEFT JOIN library_locations l ON l.code = a.location_code
