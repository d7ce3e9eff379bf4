-- First five current rows per series.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, month ORDER BY loaded_at DESC) AS rn
    FROM monthly_counts
),
cur AS (SELECT series_id, month, passengers, loaded_at FROM ranked WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY month) AS position FROM cur)
SELECT series_id, month, passengers, CAST(position AS INTEGER) AS position FROM r WHERE position <= 5
