-- AR(2) with a constant by least squares on the log-differences, from the normal equations.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, month ORDER BY loaded_at DESC) AS rn
    FROM monthly_counts
),
cur AS (SELECT series_id, month, passengers, loaded_at FROM ranked WHERE rn = 1),
lv AS (
    SELECT series_id, month, CASE WHEN passengers > 0 THEN ln(passengers) END AS lp
    FROM cur
),
ld AS (
    SELECT series_id, month, lp - lag(lp) OVER (PARTITION BY series_id ORDER BY month) AS x FROM lv
),
xs AS (
    SELECT series_id, month, x, row_number() OVER (PARTITION BY series_id ORDER BY month) AS pos
    FROM ld WHERE x IS NOT NULL
),
l AS (
    SELECT series_id, x AS y,
           lag(x, 1) OVER (PARTITION BY series_id ORDER BY pos) AS l1,
           lag(x, 2) OVER (PARTITION BY series_id ORDER BY pos) AS l2
    FROM xs
),
m AS (
    SELECT series_id, count(*) - 2 AS n_used,
           avg(y) FILTER (WHERE l2 IS NOT NULL) AS m0,
           avg(l1) FILTER (WHERE l2 IS NOT NULL) AS m1,
           avg(l2) AS m2,
           var_pop(y) FILTER (WHERE l2 IS NOT NULL) AS c00,
           var_pop(l1) FILTER (WHERE l2 IS NOT NULL) AS c11,
           var_pop(l2) AS c22,
           covar_pop(l1, l2) AS c12,
           covar_pop(y, l1) FILTER (WHERE l2 IS NOT NULL) AS c01,
           covar_pop(y, l2) AS c02
    FROM l GROUP BY 1
),
f AS (
    SELECT *, c11 * c22 - c12 * c12 AS det FROM m
),
g AS (
    SELECT series_id, n_used,
           CASE WHEN n_used < 4 THEN 'too_short'
                WHEN det IS NULL OR NOT (det > 1e-12 * c11 * c22) THEN 'degenerate'
                ELSE 'ok' END AS status,
           (c01 * c22 - c02 * c12) / det AS ar1, (c02 * c11 - c01 * c12) / det AS ar2,
           m0, m1, m2, c00, c01, c02
    FROM f
)
SELECT series_id,
       CASE WHEN status = 'ok' THEN m0 - ar1 * m1 - ar2 * m2 END AS const,
       CASE WHEN status = 'ok' THEN ar1 END AS ar1,
       CASE WHEN status = 'ok' THEN ar2 END AS ar2,
       CASE WHEN status = 'ok' THEN greatest(0, n_used * (c00 - ar1 * c01 - ar2 * c02)) END AS rss,
       CASE WHEN status = 'ok' THEN greatest(0, n_used * (c00 - ar1 * c01 - ar2 * c02)) / (n_used - 3) END AS sigma2,
       CAST(n_used AS INTEGER) AS n_used, status
FROM g
