-- Digits of the first ISBN per record.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH isb AS (
  SELECT record_id, digits AS isbn FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id
                                 ORDER BY occ_num ASC NULLS LAST, digits DESC NULLS FIRST, id) AS rn
    FROM (SELECT *, nullif(regexp_extract(field_content, '[0-9]+'), '') AS digits
          FROM varfields WHERE varfield_type_code = 'i') d) x WHERE rn = 1)
SELECT * FROM isb
