-- The hold table after ingesting the stream.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT DISTINCT * FROM hold_requests
