-- Loans overdue sixty days or more.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
SELECT c.id AS checkout_id, c.item_record_id, i.bib_record_id, c.patron_record_id, c.due_gmt,
       ((((datepart('year', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 12 + datepart('month', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) * 30 + datepart('day', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) * 86400000000 + datepart('hour', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 3600000000 + datepart('minute', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 60000000 + datepart('microseconds', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) / 86400000000.0) AS age
FROM checkouts c LEFT JOIN item_records i ON i.record_id = c.item_record_id
WHERE c.due_gmt IS NOT NULL AND ((((datepart('year', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 12 + datepart('month', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) * 30 + datepart('day', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) * 86400000000 + datepart('hour', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 3600000000 + datepart('minute', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt)) * 60000000 + datepart('microseconds', age(TIMESTAMP '2026-01-01 00:00:00', c.due_gmt))) / 86400000000.0) >= 60
