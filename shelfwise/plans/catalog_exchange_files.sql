-- Each title as an exchange record: its size and fields, or why it can't be one.
-- DuckDB dialect over the source tables.
WITH marked AS (
  SELECT record_id, marc_tag AS tag, occ_num, id, field_content AS raw,
         regexp_replace(field_content, '\|([A-Za-z0-9])', chr(31) || '\1', 'g') AS text
  FROM varfields WHERE record_id IN (SELECT record_id FROM bib_records)),
fields AS (
  SELECT record_id, 0 AS place, '001' AS tag, NULL AS occ_num, 0 AS id, '' AS raw, record_id::VARCHAR AS said FROM bib_records
  UNION ALL SELECT record_id, 1, '100', NULL, 0, best_author, '|a' || best_author FROM bib_records WHERE best_author IS NOT NULL
  UNION ALL SELECT record_id, 2, '245', NULL, 0, best_title, '|a' || best_title FROM bib_records
  UNION ALL SELECT record_id, 3, tag, occ_num, id, raw,
                   replace(CASE WHEN text = '' OR text[1] = chr(31) THEN text ELSE chr(31) || 'a' || text END, chr(31), '|')
            FROM marked),
sized AS (SELECT *, strlen(said) + CASE WHEN place = 0 THEN 1 ELSE 3 END AS bytes FROM fields),
records AS (
  SELECT record_id, (26 + sum(12 + bytes))::INTEGER AS record_bytes,
         CASE WHEN bool_or(place = 3 AND (NOT regexp_full_match(tag, '[A-Za-z0-9]{3}') OR tag LIKE '00%')) THEN 'bad_tag'
              WHEN bool_or(regexp_matches(raw, '[\x1d-\x1f]')) THEN 'control_character'
              WHEN max(bytes) > 9999 OR 26 + sum(12 + bytes) > 99999 THEN 'too_long' END AS problem,
         list(tag || said ORDER BY place, tag, occ_num NULLS LAST, id) AS fields
  FROM sized GROUP BY record_id)
SELECT record_id AS bib_record_id, problem, CASE WHEN problem IS NULL THEN record_bytes END AS record_bytes,
       CASE WHEN problem IS NULL THEN fields END AS fields
FROM records
