-- Each cohort's revenue to date carried on by the growth of all older cohorts at the ages ahead of it.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn FROM payment_ledger
),
months AS (
    SELECT account_id, CAST(date_trunc('month', payment_date) AS DATE) AS m, sum(payment_usd) AS usd
    FROM ranked WHERE rn = 1 AND account_id IS NOT NULL GROUP BY 1, 2
),
active AS (
    SELECT a.account_id, f.c, a.m, a.usd
    FROM months a JOIN (SELECT account_id, min(m) AS c FROM months GROUP BY 1) f USING (account_id)
    WHERE f.c IS NOT NULL AND a.usd <> 0
),
sizes AS (SELECT c, count(DISTINCT account_id) AS accounts FROM active GROUP BY 1),
dated AS (SELECT c, datediff('month', c, m) AS age, sum(usd) AS usd FROM active WHERE m IS NOT NULL GROUP BY 1, 2),
cohorts AS (
    SELECT c, datediff('month', c, (SELECT max(m) FROM active)) AS age_now FROM dated GROUP BY 1
),
earned AS (
    SELECT k.c, k.age_now, a.age, coalesce((SELECT sum(usd) FROM dated d WHERE d.c = k.c AND d.age <= a.age), 0) AS s
    FROM cohorts k, (SELECT unnest(range(0, 2000)) AS age) a WHERE a.age <= k.age_now
),
growth AS (
    SELECT x.age, CASE WHEN sum(y.s) > 0 THEN CAST(sum(x.s) AS DOUBLE) / CAST(sum(y.s) AS DOUBLE) END AS g
    FROM earned x JOIN earned y ON x.c = y.c AND x.age = y.age + 1 GROUP BY 1
),
ahead AS (
    SELECT e.c, e.age_now, e.s, g.age, (SELECT CASE WHEN count(h.g) = count(*) THEN product(h.g) END
        FROM growth h WHERE h.age > e.age_now AND h.age <= g.age) AS factor
    FROM earned e JOIN growth g ON g.age > e.age_now WHERE e.age = e.age_now
)
SELECT strftime(c, '%Y-%m') AS first_payment_month, age AS months_since_first,
       strftime(c + to_months(CAST(age AS INTEGER)), '%Y-%m') AS payment_month, age_now, accounts AS cohort_size_fixed,
       CAST(s AS DECIMAL(38, 6)) AS revenue_to_date, CAST(s AS DOUBLE) * factor AS forecast_revenue,
       CAST(s AS DOUBLE) * factor / accounts AS forecast_ltv
FROM ahead JOIN sizes USING (c)
