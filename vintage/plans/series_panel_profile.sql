-- Coverage and quality per series.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, month ORDER BY loaded_at DESC) AS rn
    FROM monthly_counts
),
cur AS (SELECT series_id, month, passengers, loaded_at FROM ranked WHERE rn = 1),
rev AS (
    SELECT series_id, count(*) AS revised_months FROM (
        SELECT series_id, month FROM monthly_counts GROUP BY 1, 2 HAVING count(DISTINCT loaded_at) > 1
    ) GROUP BY 1
)
SELECT c.series_id, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
       date_diff('month', min(month), max(month)) + 1 - count(*) AS missing_months,
       count(*) FILTER (WHERE passengers IS NULL) AS null_counts,
       count(*) FILTER (WHERE passengers = 0) AS zero_counts,
       coalesce(max(rev.revised_months), 0) AS revised_months
FROM cur c LEFT JOIN rev ON c.series_id = rev.series_id
GROUP BY c.series_id
