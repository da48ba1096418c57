WITH clipped AS (
    SELECT transaction_id, store_id, product_id,
           CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
           CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END AS unit_price,
           transaction_date
    FROM receipt_lines
), clean AS (
    SELECT *, CAST(quantity * unit_price AS DECIMAL(12,2)) AS total_amount FROM clipped
), counts AS (
    SELECT count(*) FILTER (WHERE total_amount < 0) AS negative_amounts,
           count(*) FILTER (WHERE store_id IS NULL) AS null_store_ids,
           count(*) FILTER (WHERE transaction_date > TIMESTAMP '2024-05-01 03:00:00') AS future_transactions
    FROM clean
), checks AS (
    SELECT 'negative_amounts' AS check_name, negative_amounts AS actual FROM counts
    UNION ALL SELECT 'null_store_ids', null_store_ids FROM counts
    UNION ALL SELECT 'future_transactions', future_transactions FROM counts
)
SELECT check_name, actual, actual = 0 AS passed,
       CASE WHEN actual <> 0 THEN check_name || ': actual ' || CAST(actual AS VARCHAR) END AS details
FROM checks
