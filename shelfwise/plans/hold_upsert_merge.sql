-- Hold table after merging the full extract into an older copy.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT DISTINCT id, record_id, patron_record_id, placed_gmt, delay_days, pickup_location_code,
       is_ir, is_ill, is_frozen, expires_gmt, note FROM hold_requests
