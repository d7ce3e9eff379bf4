-- ACF of the non-null counts by position, lags 0 to 40, by self-joins.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, month ORDER BY loaded_at DESC) AS rn
    FROM monthly_counts
),
cur AS (SELECT series_id, month, passengers, loaded_at FROM ranked WHERE rn = 1),
xs AS (
    SELECT series_id, month, CAST(passengers AS DOUBLE) AS x,
           row_number() OVER (PARTITION BY series_id ORDER BY month) AS pos
    FROM cur WHERE passengers IS NOT NULL
),
stats AS (SELECT series_id, count(*) AS n, avg(x) AS mu FROM xs GROUP BY 1),
c AS (SELECT xs.series_id, xs.pos, xs.x - stats.mu AS d FROM xs JOIN stats USING (series_id)),
lags AS (
    SELECT s.series_id, s.n, k.lag
    FROM stats s, (SELECT range AS lag FROM range(0, 40 + 1)) k
    WHERE k.lag <= s.n - 1
),
sk AS (
    SELECT l.series_id, l.n, l.lag, sum(a.d * b.d) AS s
    FROM lags l
    JOIN c a ON a.series_id = l.series_id
    JOIN c b ON b.series_id = l.series_id AND b.pos = a.pos - l.lag
    GROUP BY 1, 2, 3
),
acf AS (
    SELECT k.series_id, k.n, CAST(k.lag AS INTEGER) AS lag,
           CASE WHEN z.s <> 0 THEN k.s / z.s END AS acf
    FROM sk k JOIN sk z ON z.series_id = k.series_id AND z.lag = 0
)
SELECT series_id, lag, acf FROM acf
