-- Natural log of each current count (NULL unless positive).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, month ORDER BY loaded_at DESC) AS rn
    FROM monthly_counts
),
cur AS (SELECT series_id, month, passengers, loaded_at FROM ranked WHERE rn = 1)
SELECT series_id, month, CASE WHEN passengers > 0 THEN ln(passengers) END AS log_passengers FROM cur
