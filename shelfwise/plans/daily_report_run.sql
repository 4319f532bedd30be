-- Published row count of each report of a daily run.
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
cn AS (
  SELECT record_id, regexp_replace(trim(field_content), '\|[A-Za-z]', '', 'g') AS call_number FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY occ_num ASC NULLS LAST, id) AS rn
    FROM varfields WHERE varfield_type_code = 'c') x WHERE rn = 1),
vl AS (
  SELECT v.record_id, v.id AS varfield_id, v.field_content AS vol FROM varfields v
  WHERE v.varfield_type_code = 'v'
    AND v.record_id IN (SELECT id FROM record_metadata WHERE record_type_code = 'j')
    AND v.record_id IN (SELECT record_id FROM hold_requests)),
mt AS (
  SELECT DISTINCT code, name FROM material_types WHERE code IS NOT NULL),
fi AS (
  SELECT bib_record_id, call_number_norm, itype_code_num AS first_item_itype FROM (
    SELECT *, row_number() OVER (PARTITION BY bib_record_id
                                 ORDER BY items_display_order ASC NULLS LAST, record_id) AS rn
    FROM item_records WHERE bib_record_id IS NOT NULL) x WHERE rn = 1),
pcn AS (
  SELECT b.record_id AS bib_record_id, coalesce(fi.call_number_norm, lower(cn.call_number)) AS call_number
  FROM bib_records b LEFT JOIN fi ON fi.bib_record_id = b.record_id
  LEFT JOIN cn ON cn.record_id = b.record_id),
fvs AS (
  SELECT record_id, field_content AS volume_statement FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY occ_num ASC NULLS LAST, id) AS rn
    FROM varfields WHERE varfield_type_code = 'v'
      AND record_id IN (SELECT id FROM record_metadata WHERE record_type_code = 'j')) x WHERE rn = 1),
isb AS (
  SELECT record_id, digits AS isbn FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id
                                 ORDER BY occ_num ASC NULLS LAST, digits DESC NULLS FIRST, id) AS rn
    FROM (SELECT *, nullif(regexp_extract(field_content, '[0-9]+'), '') AS digits
          FROM varfields WHERE varfield_type_code = 'i') d) x WHERE rn = 1),
bl AS (
  SELECT record_id AS bib_record_id,
         CASE WHEN len(kept) > 0 THEN array_to_string(kept, ',') END AS bib_locations,
         CASE WHEN len(kept) > 0 THEN array_to_string(list_transform(kept, lambda x: substr(x, 1, 2)), ',') END
           AS abbv_bib_locations
  FROM (SELECT record_id, list_filter(location_codes, lambda x: x <> 'multi') AS kept FROM bib_records) b),
split AS (
  SELECT record_id,
         count(*) FILTER (WHERE age_days >= 90 AND pickup_location_code = 'os')::BIGINT AS over_90_os,
         count(*) FILTER (WHERE age_days >= 90 AND pickup_location_code <> 'os')::BIGINT AS over_90_not_os
  FROM hage GROUP BY record_id),
hdr AS (
  SELECT record_id, min(placed_gmt)::DATE AS oldest_hold_date, max(placed_gmt)::DATE AS newest_hold_date
  FROM eh GROUP BY record_id),
nc0 AS (
  SELECT w.record_id, w.bcode2 AS mat_type_code, mt.name AS mat_type, fi.first_item_itype,
         pcn.call_number, isb.isbn, 'b' || m.record_num || 'a' AS bib_record_num, w.title_id AS bib_record_id,
         b.publish_year, b.cataloging_date_gmt::DATE AS cataloging_date, b.best_title, b.best_title_norm,
         fvs.volume_statement, hdr.oldest_hold_date, hdr.newest_hold_date, bl.bib_locations,
         bl.abbv_bib_locations, w.count_active_holds, w.count_active_copies, w.count_copies_on_order
  FROM wf w JOIN record_metadata m ON m.id = w.title_id
  JOIN bib_records b ON b.record_id = w.title_id
  LEFT JOIN mt ON mt.code = w.bcode2
  LEFT JOIN fi ON fi.bib_record_id = w.title_id
  LEFT JOIN pcn ON pcn.bib_record_id = w.title_id
  LEFT JOIN isb ON isb.record_id = w.title_id
  LEFT JOIN fvs ON fvs.record_id = w.record_id
  LEFT JOIN bl ON bl.bib_record_id = w.title_id
  LEFT JOIN hdr ON hdr.record_id = w.record_id
  WHERE w.report = 'no_copies'),
nc AS (
  SELECT CASE
      WHEN coalesce(list_has_any(string_split(abbv_bib_locations, ','), ['1p', '1f']), false) THEN 'pop'
      WHEN coalesce(list_has_any(string_split(abbv_bib_locations, ','), ['2e', '2g', '2r', '2s', '2n', '3a', '3h', '3l', '3r']), false) THEN 'irf'
      WHEN coalesce(list_has_any(string_split(abbv_bib_locations, ','), ['2t', '2k']), false) THEN 'tee'
      WHEN coalesce(list_has_any(string_split(abbv_bib_locations, ','), ['1c', '1l']), false) THEN 'clc'
      WHEN coalesce(list_has_any(string_split(abbv_bib_locations, ','), ['3c', '3g', '3e']), false) THEN 'gen'
      WHEN coalesce(list_has_any(string_split(abbv_bib_locations, ','), ['2m']), false) THEN 'mag'
      WHEN coalesce(mat_type_code = 'l' AND first_item_itype = 20, false) OR coalesce(mat_type_code = 'q' AND first_item_itype = 93, false) THEN 'out'
      WHEN (coalesce(mat_type_code = 'a' AND first_item_itype = 0, false) AND coalesce(contains(lower(call_number), 'fiction'), false)) OR coalesce(mat_type_code = '5', false) OR coalesce(mat_type_code = 'i' AND first_item_itype = 70, false) OR coalesce(mat_type_code = 'g' AND first_item_itype = 100, false) OR coalesce(mat_type_code = 'g' AND first_item_itype = 101, false)
           OR coalesce(mat_type_code = '7', false) OR coalesce(mat_type_code = 'j' AND first_item_itype = 77, false) OR coalesce(mat_type_code = 'q' AND first_item_itype = 90, false) OR coalesce(mat_type_code = 'h', false) OR (coalesce(mat_type_code = 'm', false) AND coalesce(NOT contains(lower(call_number), 'easy'), false)) THEN 'pop'
      WHEN (coalesce(first_item_itype = 0, false) AND coalesce(NOT contains(lower(call_number), 'fiction'), false)) OR coalesce(mat_type_code = 's' AND first_item_itype = 30, false) OR coalesce(mat_type_code = 'c' AND first_item_itype = 157, false) OR coalesce(mat_type_code = 'a' AND first_item_itype = 10, false) THEN 'irf'
      WHEN coalesce(mat_type_code = 'i' AND first_item_itype = 72, false) OR coalesce(mat_type_code = 'l' AND first_item_itype = 24, false) OR coalesce(mat_type_code = 's' AND first_item_itype = 32, false) OR coalesce(mat_type_code = 'q' AND first_item_itype = 92, false) THEN 'tee'
      WHEN coalesce(first_item_itype = 2, false) OR coalesce(mat_type_code = 'i' AND first_item_itype = 71, false) OR coalesce(mat_type_code = 'l' AND first_item_itype = 22, false) OR coalesce(mat_type_code = 's' AND first_item_itype = 31, false) OR coalesce(mat_type_code = 'j' AND first_item_itype = 78, false) OR coalesce(mat_type_code = 'c' AND first_item_itype = 159, false)
           OR coalesce(mat_type_code = 'q' AND first_item_itype = 91, false) OR (coalesce(mat_type_code = 'm', false) AND coalesce(contains(lower(call_number), 'easy'), false)) THEN 'clc'
      WHEN coalesce(mat_type_code = 'a' AND first_item_itype = 46, false) THEN 'gen'
      ELSE 'other' END AS sort_to_sheet, * FROM nc0)
SELECT 'system_wide_holds' AS report, (SELECT count(*) FROM (
    SELECT DISTINCT 'b' || m.record_num || 'a' AS bib_num, vl.vol, b.publish_year, b.cataloging_date_gmt,
           mt.name, b.best_title, b.best_title_norm, cn.call_number, rb.count_active_holds,
           rb.count_active_copies, rb.count_copies_on_order, rb.ratio_holds_to_copies
    FROM rb JOIN record_metadata m ON m.id = rb.title_id JOIN bib_records b ON b.record_id = rb.title_id
    JOIN mt ON mt.code = rb.bcode2 LEFT JOIN cn ON cn.record_id = rb.title_id
    LEFT JOIN vl ON vl.record_id = rb.record_id) s)::BIGINT AS row_count
UNION ALL
SELECT '90_day_holds', (SELECT count(*) FROM wf w JOIN record_metadata m ON m.id = w.title_id
    JOIN bib_records b ON b.record_id = w.title_id LEFT JOIN vl ON vl.record_id = w.record_id
    WHERE w.report = 'ninety_day')::BIGINT
UNION ALL
SELECT 'holds_no_copies', (SELECT count(*) FROM nc)::BIGINT
