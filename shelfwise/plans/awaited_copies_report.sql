-- Held titles and volumes whose only supply is on order.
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
  GROUP BY eh.record_id),
ias AS (
  SELECT i.record_id AS item_record_id, c.id AS checkout_id, i.bib_record_id, i.volume_record_id,
         COALESCE((i.item_status_code IN ('-', '!', 'b', 'p', '(', '@', ')', '_', '=', '+')
                   AND (c.due_gmt IS NULL OR ((((datepart('year', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 12 + datepart('month', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) * 30 + datepart('day', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) * 86400000000 + datepart('hour', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 3600000000 + datepart('minute', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 60000000 + datepart('microseconds', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) / 86400000000.0) < 60))
               OR (i.item_status_code = 't' AND (m.record_last_updated_gmt IS NULL
                   OR ((((datepart('year', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt)) * 12 + datepart('month', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt))) * 30 + datepart('day', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt))) * 86400000000 + datepart('hour', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt)) * 3600000000 + datepart('minute', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt)) * 60000000 + datepart('microseconds', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt))) / 86400000000.0) < 60)), false) AS is_active
  FROM item_records i JOIN record_metadata m ON m.id = i.record_id
  LEFT JOIN checkouts c ON c.item_record_id = i.record_id),
acc AS (
  SELECT record_id, count(*)::BIGINT AS count_active_copies FROM (
    SELECT bib_record_id AS record_id FROM ias WHERE is_active AND bib_record_id IS NOT NULL
    UNION ALL
    SELECT volume_record_id FROM ias WHERE is_active AND volume_record_id IS NOT NULL) u
  GROUP BY record_id),
ool AS (
  SELECT o.order_record_id, o.bib_record_id, o.copies, o.location_code FROM order_lines o
  WHERE o.order_status_code = 'o' AND o.location_code IS NOT NULL AND o.location_code <> 'multi'
    AND NOT EXISTS (SELECT 1 FROM order_lines r
                    WHERE r.order_record_id = o.order_record_id AND r.received_gmt IS NOT NULL)),
coo AS (
  SELECT bib_record_id, sum(coalesce(copies, 0))::BIGINT AS count_copies_on_order FROM ool GROUP BY bib_record_id),
ds0 AS (
  SELECT a.record_id, a.record_type_code, a.title_id, a.bcode2, a.count_active_holds,
         coalesce(acc.count_active_copies, 0)::BIGINT AS count_active_copies,
         coalesce(coo.count_copies_on_order, 0)::BIGINT AS count_copies_on_order
  FROM ahc a LEFT JOIN acc ON acc.record_id = a.record_id
  LEFT JOIN coo ON coo.bib_record_id = a.title_id),
ds AS (
  SELECT *, (count_active_copies + count_copies_on_order)::BIGINT AS total_count_copies,
         CASE WHEN count_active_copies + count_copies_on_order > 0
              THEN count_active_holds::DOUBLE / (count_active_copies + count_copies_on_order) END
           AS ratio_holds_to_copies
  FROM ds0),
held AS (SELECT record_id, min(placed_gmt)::DATE AS oldest_hold_date FROM eh GROUP BY record_id),
ordered AS (
  SELECT o.bib_record_id, min(o.order_date_gmt)::DATE AS oldest_order_date FROM order_lines o
  WHERE o.order_status_code = 'o' AND o.location_code IS NOT NULL AND o.location_code <> 'multi'
    AND o.order_record_id NOT IN (SELECT order_record_id FROM order_lines WHERE received_gmt IS NOT NULL)
  GROUP BY o.bib_record_id)
SELECT ds.record_id, 'b' || m.record_num || 'a' AS bib_num, b.best_title, ds.bcode2, ds.count_active_holds,
       ds.count_copies_on_order, held.oldest_hold_date, ordered.oldest_order_date,
       date_diff('day', ordered.oldest_order_date, DATE '2026-01-01')::INTEGER AS days_on_order
FROM ds JOIN held USING (record_id) JOIN ordered ON ordered.bib_record_id = ds.title_id
JOIN bib_records b ON b.record_id = ds.title_id
LEFT JOIN record_metadata m ON m.id = ds.title_id
WHERE ds.count_active_copies = 0 AND ds.count_copies_on_order > 0
