-- Counted holds and active copies per branch.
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
ias AS (
  SELECT i.record_id AS item_record_id, c.id AS checkout_id, i.bib_record_id, i.volume_record_id,
         COALESCE((i.item_status_code IN ('-', '!', 'b', 'p', '(', '@', ')', '_', '=', '+')
                   AND (c.due_gmt IS NULL OR ((((datepart('year', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 12 + datepart('month', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) * 30 + datepart('day', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) * 86400000000 + datepart('hour', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 3600000000 + datepart('minute', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 60000000 + datepart('microseconds', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) / 86400000000.0) < 60))
               OR (i.item_status_code = 't' AND (m.record_last_updated_gmt IS NULL
                   OR ((((datepart('year', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt)) * 12 + datepart('month', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt))) * 30 + datepart('day', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt))) * 86400000000 + datepart('hour', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt)) * 3600000000 + datepart('minute', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt)) * 60000000 + datepart('microseconds', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt))) / 86400000000.0) < 60)), false) AS is_active
  FROM item_records i JOIN record_metadata m ON m.id = i.record_id
  LEFT JOIN checkouts c ON c.item_record_id = i.record_id)
SELECT coalesce(h.branch_code_num, c.branch_code_num) AS branch_code_num,
       coalesce(h.holds, 0)::BIGINT AS holds, coalesce(c.active_copies, 0)::BIGINT AS active_copies,
       CASE WHEN coalesce(c.active_copies, 0) > 0 THEN coalesce(h.holds, 0)::DOUBLE / c.active_copies END AS holds_per_copy
FROM (SELECT l.branch_code_num, count(*) AS holds FROM eh JOIN library_locations l ON l.code = eh.pickup_location_code
      WHERE eh.ptype_code IN (0,1,2,3,5,6,10,11,12,15,22,30,31,32,40,41,196) GROUP BY 1) h
FULL OUTER JOIN (SELECT l.branch_code_num, count(*) AS active_copies FROM ias
      JOIN item_records i ON i.record_id = ias.item_record_id
      JOIN library_locations l ON l.code = i.location_code WHERE ias.is_active GROUP BY 1) c
  ON h.branch_code_num IS NOT DISTINCT FROM c.branch_code_num
