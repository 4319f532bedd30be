-- Shelving locations of existing branches.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT l.code AS location_code, l.branch_code_num, l.is_public::INTEGER AS is_public
FROM library_locations l WHERE l.branch_code_num IN (SELECT code_num FROM library_branches)
ORDER BY l.branch_code_num
