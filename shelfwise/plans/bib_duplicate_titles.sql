-- Titles sharing normalised title and author.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT title_norm, author_norm, count(*)::BIGINT AS titles, list(record_id ORDER BY record_id) AS bib_record_ids
FROM (SELECT record_id, lower(regexp_replace(trim(best_title_norm), '\s+', ' ', 'g')) AS title_norm, lower(regexp_replace(trim(best_author_norm), '\s+', ' ', 'g')) AS author_norm
      FROM bib_records WHERE best_author_norm IS NOT NULL) b
GROUP BY 1, 2 HAVING count(*) >= 2
