-- uses: placed_elements
SELECT column_name, row_count - filled AS null_count, row_count
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM placed_elements)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
)
