-- The ten titles that share the most telling words with each search.
-- DuckDB dialect over the source tables.
WITH searches(search) AS (VALUES ('lantern keeper'), ('The Hidden GARDEN'), ('café rooke')),
asked AS (
  SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM searches),
titles AS (
  SELECT record_id, best_title,
         regexp_extract_all(lower(best_title), '[\p{L}\p{M}\p{Nd}]+')
         || coalesce(regexp_extract_all(lower(best_author), '[\p{L}\p{M}\p{Nd}]+'), []) AS words
  FROM bib_records),
entries AS (
  SELECT record_id, word, count(*) AS f, any_value(len) AS len
  FROM (SELECT record_id, unnest(words) AS word, len(words) AS len FROM titles) GROUP BY record_id, word),
totals AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM titles),
holders AS (SELECT word, count(*) AS n FROM entries GROUP BY word),
scored AS (
  SELECT a.search, e.record_id,
         round(sum(ln(1 + (t.n - h.n + 0.5) / (h.n + 0.5)) * 2.2 * e.f
                   / (e.f + 1.2 * (0.25 + 0.75 * e.len / t.mean))), 6) AS score
  FROM asked a JOIN entries e USING (word) JOIN holders h USING (word) CROSS JOIN totals t
  GROUP BY a.search, e.record_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, record_id) AS match_rank FROM scored)
SELECT r.search, r.match_rank::INTEGER AS match_rank, r.record_id AS bib_record_id, 'b' || m.record_num || 'a' AS bib_num,
       b.best_title, r.score
FROM ranked r JOIN bib_records b ON b.record_id = r.record_id LEFT JOIN record_metadata m ON m.id = r.record_id
WHERE match_rank <= 10
