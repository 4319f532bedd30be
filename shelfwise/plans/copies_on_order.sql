-- Copies on order per title.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH ool AS (
  SELECT o.order_record_id, o.bib_record_id, o.copies, o.location_code FROM order_lines o
  WHERE o.order_status_code = 'o' AND o.location_code IS NOT NULL AND o.location_code <> 'multi'
    AND NOT EXISTS (SELECT 1 FROM order_lines r
                    WHERE r.order_record_id = o.order_record_id AND r.received_gmt IS NOT NULL)),
coo AS (
  SELECT bib_record_id, sum(coalesce(copies, 0))::BIGINT AS count_copies_on_order FROM ool GROUP BY bib_record_id)
SELECT * FROM coo
