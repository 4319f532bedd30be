-- Family of each title: smallest id in its connected component (recursive reachability).
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH RECURSIVE
members AS (
  SELECT DISTINCT 'i:' || regexp_extract(field_content, '[0-9]+') AS key, record_id AS node FROM varfields
  WHERE varfield_type_code = 'i' AND length(regexp_extract(field_content, '[0-9]+')) >= 10
    AND record_id IN (SELECT record_id FROM bib_records)
  UNION
  SELECT DISTINCT 'v:' || volume_record_id, bib_record_id FROM volume_links
  WHERE bib_record_id IN (SELECT record_id FROM bib_records)),
hubs AS (SELECT key, min(node) AS hub FROM members GROUP BY key),
edges AS (SELECT m.node AS src, h.hub AS dst FROM members m JOIN hubs h USING (key)
          UNION SELECT h.hub, m.node FROM members m JOIN hubs h USING (key)),
reach(node, other) AS (
  SELECT record_id, record_id FROM bib_records
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other),
fam AS (SELECT node, min(other) AS family_id FROM reach GROUP BY node)
SELECT node AS bib_record_id, family_id, count(*) OVER (PARTITION BY family_id)::BIGINT AS family_size FROM fam
