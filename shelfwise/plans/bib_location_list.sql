-- Shelving locations per title.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH bl AS (
  SELECT record_id AS bib_record_id,
         CASE WHEN len(kept) > 0 THEN array_to_string(kept, ',') END AS bib_locations,
         CASE WHEN len(kept) > 0 THEN array_to_string(list_transform(kept, lambda x: substr(x, 1, 2)), ',') END
           AS abbv_bib_locations
  FROM (SELECT record_id, list_filter(location_codes, lambda x: x <> 'multi') AS kept FROM bib_records) b)
SELECT * FROM bl
