-- Titles with idle copies that the patrons of a reported title hold too.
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
hw AS (
  SELECT eh.*, eh.placed_gmt + to_days(coalesce(eh.delay_days, 0)) AS wanted_from FROM eh),
hage AS (
  SELECT hw.*, (CASE WHEN wanted_from <= TIMESTAMP '2026-01-01 00:00:00'
              THEN round(epoch(age(TIMESTAMP '2026-01-01 00:00:00', wanted_from)) / 86400.0)
              ELSE -round(epoch(age(wanted_from, TIMESTAMP '2026-01-01 00:00:00')) / 86400.0) END)::INTEGER AS age_days
  FROM hw),
aged AS (
  SELECT record_id, count(*)::BIGINT AS aged_holds, min(wanted_from) AS oldest_wanted_from
  FROM hage WHERE age_days >= 90 GROUP BY record_id),
rb AS (
  SELECT * FROM ds
  WHERE count_active_copies > 0 AND count_active_holds > 0 AND (
    (record_type_code = 'b' AND ((bcode2 IN ('g', 'r') AND ratio_holds_to_copies > 9)
                              OR (bcode2 IN ('i', 'j', 'q', '8') AND ratio_holds_to_copies > 6)
                              OR (bcode2 NOT IN ('g', 'i', 'j', 'q', '8') AND ratio_holds_to_copies > 3)))
    OR (record_type_code = 'j' AND ((bcode2 = 'g' AND ratio_holds_to_copies > 9)
                                 OR (bcode2 IN ('i', 'j', 'q') AND ratio_holds_to_copies > 6)
                                 OR (bcode2 NOT IN ('g', 'i', 'j', 'q') AND ratio_holds_to_copies > 3))))),
wf AS (
  SELECT ds.*, CASE
      WHEN ds.record_id IN (SELECT record_id FROM rb) THEN 'system_wide'
      WHEN ds.record_id IN (SELECT record_id FROM aged) AND count_active_copies > 0
           AND count_active_holds > 0 THEN 'ninety_day'
      WHEN count_active_copies = 0 AND count_copies_on_order = 0 THEN 'no_copies' END AS report
  FROM ds),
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
  WHERE w.record_type_code = 'b'),
idle AS (
  SELECT bib_record_id AS title_id, count(*) AS idle_copies FROM free
  WHERE bib_record_id IS NOT NULL
    AND record_id NOT IN (SELECT item_record_id FROM for_volumes UNION ALL SELECT item_record_id FROM for_titles)
  GROUP BY bib_record_id),
holders AS (
  SELECT DISTINCT t.title_id, h.patron_record_id AS patron
  FROM (SELECT record_id, patron_record_id FROM hold_requests
        UNION ALL SELECT record_id, patron_record_id FROM hold_history) h
  JOIN tgt t ON t.record_id = h.record_id WHERE t.title_id IS NOT NULL),
sizes AS (SELECT title_id, count(*) AS n FROM holders GROUP BY title_id),
pairs AS (
  SELECT a.title_id AS a, b.title_id AS b, count(*) AS shared
  FROM holders a JOIN holders b ON b.patron = a.patron AND b.title_id <> a.title_id
  WHERE a.title_id IN (SELECT title_id FROM wf WHERE report IS NOT NULL) AND b.title_id IN (SELECT title_id FROM idle)
  GROUP BY a.title_id, b.title_id),
scored AS (
  SELECT p.*, round(p.shared / sqrt(x.n * y.n), 6) AS similarity
  FROM pairs p JOIN sizes x ON x.title_id = p.a JOIN sizes y ON y.title_id = p.b WHERE p.shared >= 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS offer_rank
  FROM scored WHERE similarity >= 0.1)
SELECT r.a AS bib_record_id, r.b AS offered_bib_record_id, r.offer_rank::INTEGER AS offer_rank,
       r.shared AS shared_patrons, r.similarity, i.idle_copies
FROM ranked r JOIN idle i ON i.title_id = r.b WHERE offer_rank <= 5
