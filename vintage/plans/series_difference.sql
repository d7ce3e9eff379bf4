-- First difference of the counts by position.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, month ORDER BY loaded_at DESC) AS rn
    FROM monthly_counts
),
cur AS (SELECT series_id, month, passengers, loaded_at FROM ranked WHERE rn = 1)
SELECT series_id, month, passengers - lag(passengers) OVER (PARTITION BY series_id ORDER BY month) AS diff
FROM cur
