-- Call number staff shelve by, per title.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH cn AS (
  SELECT record_id, regexp_replace(trim(field_content), '\|[A-Za-z]', '', 'g') AS call_number FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY occ_num ASC NULLS LAST, id) AS rn
    FROM varfields WHERE varfield_type_code = 'c') x WHERE rn = 1),
fi AS (
  SELECT bib_record_id, call_number_norm, itype_code_num AS first_item_itype FROM (
    SELECT *, row_number() OVER (PARTITION BY bib_record_id
                                 ORDER BY items_display_order ASC NULLS LAST, record_id) AS rn
    FROM item_records WHERE bib_record_id IS NOT NULL) x WHERE rn = 1),
pcn AS (
  SELECT b.record_id AS bib_record_id, coalesce(fi.call_number_norm, lower(cn.call_number)) AS call_number
  FROM bib_records b LEFT JOIN fi ON fi.bib_record_id = b.record_id
  LEFT JOIN cn ON cn.record_id = b.record_id)
SELECT * FROM pcn
