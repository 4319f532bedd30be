-- First failed check of each hold.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT h.id AS hold_id, h.row_copies, CASE
    WHEN m.id IS NULL THEN 'unknown_record'
    WHEN m.record_type_code NOT IN ('b', 'j') THEN 'not_title_or_volume'
    WHEN h.is_ir IS NULL OR h.is_ill IS NULL OR h.is_frozen IS NULL THEN 'null_flag'
    WHEN p.record_id IS NULL THEN 'unknown_patron'
    WHEN h.placed_gmt > TIMESTAMP '2026-01-01 00:00:00' THEN 'future_placed' END AS reason
FROM (SELECT id, count(*)::BIGINT AS row_copies, any_value(record_id) AS record_id, any_value(patron_record_id) AS patron_record_id,
             any_value(is_ir) AS is_ir, any_value(is_ill) AS is_ill, any_value(is_frozen) AS is_frozen,
             any_value(placed_gmt) AS placed_gmt FROM hold_requests GROUP BY id) h
LEFT JOIN record_metadata m ON m.id = h.record_id
LEFT JOIN patron_records p ON p.record_id = h.patron_record_id
