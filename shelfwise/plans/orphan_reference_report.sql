-- Broken references between source tables.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT 'hold_unknown_record' AS "check", (SELECT count(DISTINCT id) FROM hold_requests WHERE record_id NOT IN (SELECT id FROM record_metadata))::BIGINT AS violations
UNION ALL SELECT 'hold_unknown_patron', (SELECT count(DISTINCT id) FROM hold_requests WHERE patron_record_id NOT IN (SELECT record_id FROM patron_records))::BIGINT
UNION ALL SELECT 'copy_without_title', (SELECT count(DISTINCT record_id) FROM item_records WHERE bib_record_id IS NULL OR bib_record_id NOT IN (SELECT record_id FROM bib_records))::BIGINT
UNION ALL SELECT 'volume_many_titles', (SELECT count(*) FROM (SELECT volume_record_id FROM volume_links GROUP BY 1 HAVING count(DISTINCT bib_record_id) >= 2) v)::BIGINT
UNION ALL SELECT 'loan_unknown_copy', (SELECT count(DISTINCT id) FROM checkouts WHERE item_record_id IS NULL OR item_record_id NOT IN (SELECT record_id FROM item_records))::BIGINT
UNION ALL SELECT 'copy_many_loans', (SELECT count(*) FROM (SELECT item_record_id FROM checkouts GROUP BY 1 HAVING count(*) >= 2) c)::BIGINT
UNION ALL SELECT 'order_unknown_title', (SELECT count(DISTINCT order_record_id) FROM order_lines WHERE bib_record_id NOT IN (SELECT record_id FROM bib_records))::BIGINT
UNION ALL SELECT 'location_unknown_branch', (SELECT count(DISTINCT code) FROM library_locations WHERE branch_code_num IS NOT NULL AND branch_code_num NOT IN (SELECT code_num FROM library_branches))::BIGINT
