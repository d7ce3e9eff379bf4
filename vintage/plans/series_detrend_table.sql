-- Counts, logs and log-differences.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, month ORDER BY loaded_at DESC) AS rn
    FROM monthly_counts
),
cur AS (SELECT series_id, month, passengers, loaded_at FROM ranked WHERE rn = 1),
lv AS (SELECT series_id, month, passengers, CASE WHEN passengers > 0 THEN ln(passengers) END AS log_value FROM cur)
SELECT series_id, month, passengers, log_value,
       log_value - lag(log_value) OVER (PARTITION BY series_id ORDER BY month) AS log_diff
FROM lv
