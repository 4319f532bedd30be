-- Item type of each title's first copy.
-- Report date 2026-01-01; DuckDB dialect over the source tables.
WITH fi AS (
  SELECT bib_record_id, call_number_norm, itype_code_num AS first_item_itype FROM (
    SELECT *, row_number() OVER (PARTITION BY bib_record_id
                                 ORDER BY items_display_order ASC NULLS LAST, record_id) AS rn
    FROM item_records WHERE bib_record_id IS NOT NULL) x WHERE rn = 1)
SELECT bib_record_id, first_item_itype FROM fi
