-- Order activity per title and status.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT bib_record_id, order_status_code, count(DISTINCT order_record_id)::BIGINT AS orders,
       count(*)::BIGINT AS lines, sum(coalesce(copies, 0))::BIGINT AS copies,
       count(DISTINCT CASE WHEN received_gmt IS NOT NULL THEN order_record_id END)::BIGINT AS received_orders,
       count(*) FILTER (WHERE location_code = 'multi')::BIGINT AS multi_lines
FROM order_lines GROUP BY 1, 2
