-- Holds that never reach a report, by first reason.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH vt AS (
  SELECT volume_record_id, min(bib_record_id) AS title_id FROM volume_links GROUP BY volume_record_id),
tgt AS (
  SELECT m.id AS record_id, m.record_type_code,
         CASE WHEN m.record_type_code = 'b' THEN m.id ELSE vt.title_id END AS title_id
  FROM record_metadata m LEFT JOIN vt ON vt.volume_record_id = m.id
  WHERE m.record_type_code IN ('b', 'j'))
SELECT reason, count(*)::BIGINT AS holds FROM (
  SELECT CASE
      WHEN m.id IS NULL THEN 'unknown_record'
      WHEN m.record_type_code NOT IN ('b', 'j') THEN 'copy_or_other_level'
      WHEN coalesce(h.is_ir, true) OR coalesce(h.is_ill, true) THEN 'borrowed_or_ill'
      WHEN coalesce(h.is_frozen, true) THEN 'frozen'
      WHEN b.record_id IS NOT NULL AND b.cataloging_date_gmt IS NULL THEN 'awaiting_cataloging'
      WHEN t.title_id IS NULL OR b.record_id IS NULL THEN 'no_title'
      WHEN b.bcode2 IS NULL OR b.bcode2 IN ('s', 'n') THEN 'serial_or_untyped'
      ELSE 'reported' END AS reason
  FROM (SELECT DISTINCT * FROM hold_requests) h
  LEFT JOIN record_metadata m ON m.id = h.record_id
  LEFT JOIN tgt t ON t.record_id = h.record_id
  LEFT JOIN bib_records b ON b.record_id = t.title_id) x
GROUP BY reason
