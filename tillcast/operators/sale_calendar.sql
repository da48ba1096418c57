WITH daily AS (
    SELECT CAST(transaction_date AS DATE) AS sale_date, count(*) AS lines
    FROM receipt_lines
    GROUP BY 1
)
SELECT sale_date, lines,
       CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
       CAST(isodow(sale_date) AS INTEGER) AS iso_weekday,
       CAST(DATE '2024-04-30' - sale_date AS INTEGER) AS days_before_as_of,
       sale_date >= DATE '2024-01-31' AS in_impact_window,
       sale_date >= DATE '2024-01-01' AS in_ranking_read,
       sale_date >= DATE '2024-02-01' AS in_ranking_shown,
       CAST(sale_date + 1 AS TIMESTAMP) + INTERVAL 2 HOUR AS nightly_load_at
FROM daily
