-- Row statistics of each source table.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT 'hold_requests' AS table_name, (SELECT count(*) FROM hold_requests)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM hold_requests) d)::BIGINT AS distinct_rows, (SELECT count(*) FROM hold_requests WHERE id IS NULL)::BIGINT AS null_first_column
 UNION ALL SELECT 'record_metadata' AS table_name, (SELECT count(*) FROM record_metadata)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM record_metadata) d)::BIGINT AS distinct_rows, (SELECT count(*) FROM record_metadata WHERE id IS NULL)::BIGINT AS null_first_column
 UNION ALL SELECT 'volume_links' AS table_name, (SELECT count(*) FROM volume_links)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM volume_links) d)::BIGINT AS distinct_rows, (SELECT count(*) FROM volume_links WHERE id IS NULL)::BIGINT AS null_first_column
 UNION ALL SELECT 'bib_records' AS table_name, (SELECT count(*) FROM bib_records)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM bib_records) d)::BIGINT AS distinct_rows, (SELECT count(*) FROM bib_records WHERE record_id IS NULL)::BIGINT AS null_first_column
 UNION ALL SELECT 'patron_records' AS table_name, (SELECT count(*) FROM patron_records)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM patron_records) d)::BIGINT AS distinct_rows, (SELECT count(*) FROM patron_records WHERE record_id IS NULL)::BIGINT AS null_first_column
 UNION ALL SELECT 'item_records' AS table_name, (SELECT count(*) FROM item_records)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM item_records) d)::BIGINT AS distinct_rows, (SELECT count(*) FROM item_records WHERE record_id IS NULL)::BIGINT AS null_first_column
 UNION ALL SELECT 'checkouts' AS table_name, (SELECT count(*) FROM checkouts)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM checkouts) d)::BIGINT AS distinct_rows, (SELECT count(*) FROM checkouts WHERE id IS NULL)::BIGINT AS null_first_column
 UNION ALL SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) d)::BIGINT AS distinct_rows, (SELECT count(*) FROM order_lines WHERE order_record_id IS NULL)::BIGINT AS null_first_column
 UNION ALL SELECT 'varfields' AS table_name, (SELECT count(*) FROM varfields)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM varfields) d)::BIGINT AS distinct_rows, (SELECT count(*) FROM varfields WHERE id IS NULL)::BIGINT AS null_first_column
 UNION ALL SELECT 'material_types' AS table_name, (SELECT count(*) FROM material_types)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM material_types) d)::BIGINT AS distinct_rows, (SELECT count(*) FROM material_types WHERE material_property_id IS NULL)::BIGINT AS null_first_column
 UNION ALL SELECT 'library_locations' AS table_name, (SELECT count(*) FROM library_locations)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM library_locations) d)::BIGINT AS distinct_rows, (SELECT count(*) FROM library_locations WHERE code IS NULL)::BIGINT AS null_first_column
 UNION ALL SELECT 'library_branches' AS table_name, (SELECT count(*) FROM library_branches)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM library_branches) d)::BIGINT AS distinct_rows, (SELECT count(*) FROM library_branches WHERE code_num IS NULL)::BIGINT AS null_first_column
