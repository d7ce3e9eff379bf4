-- Counts rebuilt from the mean log-difference, accumulated from the first observation.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, month ORDER BY loaded_at DESC) AS rn
    FROM monthly_counts
),
cur AS (SELECT series_id, month, passengers, loaded_at FROM ranked WHERE rn = 1),
lv AS (SELECT series_id, month, passengers, CASE WHEN passengers > 0 THEN ln(passengers) END AS lp FROM cur),
ld AS (
    SELECT *, lp - lag(lp) OVER (PARTITION BY series_id ORDER BY month) AS x,
           first_value(passengers) OVER (PARTITION BY series_id ORDER BY month) AS p0,
           first_value(lp) OVER (PARTITION BY series_id ORDER BY month) AS lp0
    FROM lv
),
mu AS (SELECT series_id, avg(x) AS mu FROM ld GROUP BY 1)
SELECT ld.series_id, ld.month, ld.passengers AS actual,
       exp(ld.lp0 + sum(CASE WHEN ld.x IS NOT NULL THEN mu.mu ELSE 0 END)
           OVER (PARTITION BY ld.series_id ORDER BY ld.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS predicted
FROM ld JOIN mu ON ld.series_id = mu.series_id
WHERE mu.mu IS NOT NULL AND ld.p0 > 0
