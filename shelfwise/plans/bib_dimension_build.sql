-- One display row per title.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH cn AS (
  SELECT record_id, regexp_replace(trim(field_content), '\|[A-Za-z]', '', 'g') AS call_number FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY occ_num ASC NULLS LAST, id) AS rn
    FROM varfields WHERE varfield_type_code = 'c') x WHERE rn = 1),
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
  FROM (SELECT record_id, list_filter(location_codes, lambda x: x <> 'multi') AS kept FROM bib_records) b)
SELECT b.record_id AS bib_record_id, 'b' || m.record_num || 'a' AS bib_record_num, b.bcode2, mt.name AS mat_type,
       b.publish_year, b.cataloging_date_gmt::DATE AS cataloging_date, b.best_title, b.best_title_norm, b.best_author,
       cn.call_number, pcn.call_number AS preferred_call_number, fi.first_item_itype, isb.isbn,
       bl.bib_locations, bl.abbv_bib_locations
FROM bib_records b LEFT JOIN record_metadata m ON m.id = b.record_id LEFT JOIN mt ON mt.code = b.bcode2
LEFT JOIN cn ON cn.record_id = b.record_id LEFT JOIN pcn ON pcn.bib_record_id = b.record_id
LEFT JOIN fi ON fi.bib_record_id = b.record_id LEFT JOIN isb ON isb.record_id = b.record_id
LEFT JOIN bl ON bl.bib_record_id = b.record_id
