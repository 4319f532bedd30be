-- How often and how long each title's copies were on loan in the past year.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH loans AS (
  SELECT DISTINCT id, item_record_id, checkout_gmt, checkin_gmt FROM loan_history
  UNION ALL
  SELECT DISTINCT id, item_record_id, checkout_gmt, NULL FROM checkouts WHERE id NOT IN (SELECT id FROM loan_history)),
spans AS (
  SELECT *, greatest(checkout_gmt, TIMESTAMP '2025-01-01') AS a,
         least(coalesce(checkin_gmt, TIMESTAMP '2026-01-01'), TIMESTAMP '2026-01-01') AS b FROM loans),
marked AS (
  SELECT *, coalesce(a > max(b) OVER (PARTITION BY item_record_id ORDER BY a, b, id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_new
  FROM spans WHERE a < b),
islands AS (
  SELECT item_record_id, min(a) AS a, max(b) AS b
  FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY item_record_id ORDER BY a, b, id) AS island FROM marked)
  GROUP BY item_record_id, island),
days AS (
  SELECT item_record_id, sum(epoch_us(b) - epoch_us(a))::BIGINT AS micros FROM islands GROUP BY item_record_id),
counts AS (
  SELECT item_record_id, count(*) AS n FROM loans
  WHERE checkout_gmt >= TIMESTAMP '2025-01-01' AND checkout_gmt < TIMESTAMP '2026-01-01' GROUP BY item_record_id)
SELECT i.bib_record_id, count(*) AS copies, coalesce(sum(c.n), 0)::BIGINT AS loans,
       coalesce(sum(c.n), 0) / count(*) AS turnover, coalesce(sum(d.micros), 0) / 86400000000.0 AS days_out,
       coalesce(sum(d.micros), 0) / 86400000000.0 / (365 * count(*)) AS share_out, count(*) FILTER (d.micros IS NULL) AS idle_copies
FROM item_records i LEFT JOIN days d ON d.item_record_id = i.record_id LEFT JOIN counts c ON c.item_record_id = i.record_id
WHERE i.bib_record_id IS NOT NULL GROUP BY i.bib_record_id
