-- Every label of each held volume.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH vl AS (
  SELECT v.record_id, v.id AS varfield_id, v.field_content AS vol FROM varfields v
  WHERE v.varfield_type_code = 'v'
    AND v.record_id IN (SELECT id FROM record_metadata WHERE record_type_code = 'j')
    AND v.record_id IN (SELECT record_id FROM hold_requests))
SELECT * FROM vl
