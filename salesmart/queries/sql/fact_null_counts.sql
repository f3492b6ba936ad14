SELECT column_name, total_rows, total_rows - filled_rows AS null_rows
FROM (UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM fact_sales)
      ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled_rows)
