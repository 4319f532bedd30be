-- Holds placed on copies.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT h.id AS hold_id, h.record_id AS item_record_id, i.bib_record_id, i.item_status_code, i.itype_code_num
FROM (SELECT DISTINCT * FROM hold_requests) h JOIN record_metadata m ON m.id = h.record_id AND m.record_type_code = 'i'
LEFT JOIN item_records i ON i.record_id = h.record_id
