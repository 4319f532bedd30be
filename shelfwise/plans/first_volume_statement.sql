-- First volume statement per volume.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH fvs AS (
  SELECT record_id, field_content AS volume_statement FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY occ_num ASC NULLS LAST, id) AS rn
    FROM varfields WHERE varfield_type_code = 'v'
      AND record_id IN (SELECT id FROM record_metadata WHERE record_type_code = 'j')) x WHERE rn = 1)
SELECT * FROM fvs
