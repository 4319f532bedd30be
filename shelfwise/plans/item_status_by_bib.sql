-- Copies per title and status.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT bib_record_id, item_status_code, count(*)::BIGINT AS copies,
       count(*) FILTER (WHERE record_id IN (SELECT item_record_id FROM checkouts))::BIGINT AS on_loan
FROM item_records GROUP BY 1, 2
