-- The extracted relation as a multiset.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT * FROM hold_requests
