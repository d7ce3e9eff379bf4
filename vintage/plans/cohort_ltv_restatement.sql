-- Change of unrounded cohort-month revenue between the ledger loaded before 2024-07-01 and now.
WITH then_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger WHERE loaded_at < TIMESTAMP '2024-07-01 00:00:00'
),
now_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger
),
am_then AS (
    SELECT account_id, CAST(date_trunc('month', payment_date) AS DATE) AS m, sum(payment_usd) AS s
    FROM then_ranked WHERE rn = 1 AND account_id IS NOT NULL GROUP BY 1, 2
),
am_now AS (
    SELECT account_id, CAST(date_trunc('month', payment_date) AS DATE) AS m, sum(payment_usd) AS s
    FROM now_ranked WHERE rn = 1 AND account_id IS NOT NULL GROUP BY 1, 2
),
rev_then AS (
    SELECT f.f AS c, a.m, sum(a.s) AS pay
    FROM am_then a JOIN (SELECT account_id, min(m) AS f FROM am_then GROUP BY 1) f
      ON a.account_id = f.account_id
    WHERE f.f IS NOT NULL AND a.s <> 0 GROUP BY 1, 2
),
rev_now AS (
    SELECT f.f AS c, a.m, sum(a.s) AS pay
    FROM am_now a JOIN (SELECT account_id, min(m) AS f FROM am_now GROUP BY 1) f
      ON a.account_id = f.account_id
    WHERE f.f IS NOT NULL AND a.s <> 0 GROUP BY 1, 2
),
joined AS (
    SELECT coalesce(t.c, n.c) AS c, CASE WHEN t.c IS NOT NULL THEN t.m ELSE n.m END AS m,
           coalesce(t.pay, 0) AS pay_as_of, coalesce(n.pay, 0) AS pay_now,
           t.pay IS NULL OR n.pay IS NULL OR t.pay <> n.pay AS changed
    FROM rev_then t FULL OUTER JOIN rev_now n
      ON t.c IS NOT DISTINCT FROM n.c AND t.m IS NOT DISTINCT FROM n.m
)
SELECT strftime(c, '%Y-%m') AS first_payment_month, strftime(m, '%Y-%m') AS payment_month,
       CAST(round(pay_as_of, 2) AS DECIMAL(38, 2)) AS pay_as_of,
       CAST(round(pay_now, 2) AS DECIMAL(38, 2)) AS pay_now,
       CAST(round(pay_now - pay_as_of, 2) AS DECIMAL(38, 2)) AS change
FROM joined WHERE changed
