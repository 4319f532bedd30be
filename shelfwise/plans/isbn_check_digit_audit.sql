-- Check-digit status of every ISBN field.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT varfield_id, record_id, candidate, CASE
    WHEN regexp_full_match(candidate, '[0-9]{9}[0-9X]') AND list_sum(list_transform(range(10), lambda i:
         (10 - i) * CASE WHEN substr(candidate, i + 1, 1) = 'X' THEN 10 ELSE substr(candidate, i + 1, 1)::INTEGER END)) % 11 = 0 THEN 'isbn10_ok'
    WHEN regexp_full_match(candidate, '[0-9]{9}[0-9X]') THEN 'isbn10_bad'
    WHEN regexp_full_match(candidate, '[0-9]{13}') AND list_sum(list_transform(range(13), lambda i:
         CASE WHEN i % 2 = 0 THEN 1 ELSE 3 END * substr(candidate, i + 1, 1)::INTEGER)) % 10 = 0 THEN 'isbn13_ok'
    WHEN regexp_full_match(candidate, '[0-9]{13}') THEN 'isbn13_bad'
    ELSE 'malformed' END AS status
FROM (SELECT id AS varfield_id, record_id, nullif(upper(replace(regexp_extract(trim(regexp_replace(field_content, '\|[A-Za-z]', '', 'g')), '^[0-9Xx-]*'), '-', '')), '') AS candidate FROM varfields WHERE varfield_type_code = 'i') v
