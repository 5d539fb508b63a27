WITH nulls AS (
    SELECT 'before' AS stage, count(*) AS n_rows, count(*) - count(COLUMNS(*))
    FROM price_panel
    WHERE category = 'Rentals'
    UNION ALL BY NAME
    SELECT 'after' AS stage, count(*) AS n_rows, count(*) - count(COLUMNS(*))
    FROM rent_model_input
)
SELECT stage, column_name, n_rows, n_null
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (stage, n_rows)) INTO NAME column_name VALUE n_null)
