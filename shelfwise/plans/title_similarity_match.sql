-- All pairs of same-material titles with word-set Jaccard of at least 0.8 (brute force).
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT a.record_id AS bib_a, b.record_id AS bib_b,
       len(list_intersect(a.w, b.w)) / (len(a.w) + len(b.w) - len(list_intersect(a.w, b.w)))::DOUBLE AS similarity
FROM (SELECT record_id, bcode2, list_distinct(list_filter(regexp_split_to_array(lower(best_title_norm), '\s+'), lambda x: x <> '')) AS w
      FROM bib_records WHERE bcode2 IS NOT NULL) a
JOIN (SELECT record_id, bcode2, list_distinct(list_filter(regexp_split_to_array(lower(best_title_norm), '\s+'), lambda x: x <> '')) AS w
      FROM bib_records WHERE bcode2 IS NOT NULL) b
  ON a.bcode2 = b.bcode2 AND a.record_id < b.record_id AND len(a.w) > 0 AND len(b.w) > 0
WHERE 5 * len(list_intersect(a.w, b.w)) >= 4 * (len(a.w) + len(b.w) - len(list_intersect(a.w, b.w)))
