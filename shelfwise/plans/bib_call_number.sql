-- First call number of each record, cleaned.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH cn AS (
  SELECT record_id, regexp_replace(trim(field_content), '\|[A-Za-z]', '', 'g') AS call_number FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY occ_num ASC NULLS LAST, id) AS rn
    FROM varfields WHERE varfield_type_code = 'c') x WHERE rn = 1)
SELECT * FROM cn
