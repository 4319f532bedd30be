-- Material code to name.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH mt AS (
  SELECT DISTINCT code, name FROM material_types WHERE code IS NOT NULL)
SELECT * FROM mt
