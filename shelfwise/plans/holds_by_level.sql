-- Holds per record level.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT m.record_type_code, count(*)::BIGINT AS hold_count
FROM (SELECT DISTINCT * FROM hold_requests) h LEFT JOIN record_metadata m ON m.id = h.record_id
GROUP BY m.record_type_code
