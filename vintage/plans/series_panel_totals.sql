-- Total passengers, series present and series reporting per month.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, month ORDER BY loaded_at DESC) AS rn
    FROM monthly_counts
),
cur AS (SELECT series_id, month, passengers, loaded_at FROM ranked WHERE rn = 1)
SELECT month, sum(passengers) AS passengers, count(*) AS series, count(passengers) AS reporting
FROM cur GROUP BY 1
