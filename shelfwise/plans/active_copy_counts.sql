-- Active copy rows per title and per volume.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH ias AS (
  SELECT i.record_id AS item_record_id, c.id AS checkout_id, i.bib_record_id, i.volume_record_id,
         COALESCE((i.item_status_code IN ('-', '!', 'b', 'p', '(', '@', ')', '_', '=', '+')
                   AND (c.due_gmt IS NULL OR ((((datepart('year', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 12 + datepart('month', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) * 30 + datepart('day', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) * 86400000000 + datepart('hour', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 3600000000 + datepart('minute', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 60000000 + datepart('microseconds', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) / 86400000000.0) < 60))
               OR (i.item_status_code = 't' AND (m.record_last_updated_gmt IS NULL
                   OR ((((datepart('year', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt)) * 12 + datepart('month', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt))) * 30 + datepart('day', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt))) * 86400000000 + datepart('hour', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt)) * 3600000000 + datepart('minute', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt)) * 60000000 + datepart('microseconds', age(TIMESTAMP '2026-01-01 00:00:00', m.record_last_updated_gmt))) / 86400000000.0) < 60)), false) AS is_active
  FROM item_records i JOIN record_metadata m ON m.id = i.record_id
  LEFT JOIN checkouts c ON c.item_record_id = i.record_id),
acc AS (
  SELECT record_id, count(*)::BIGINT AS count_active_copies FROM (
    SELECT bib_record_id AS record_id FROM ias WHERE is_active AND bib_record_id IS NOT NULL
    UNION ALL
    SELECT volume_record_id FROM ias WHERE is_active AND volume_record_id IS NOT NULL) u
  GROUP BY record_id)
SELECT * FROM acc
