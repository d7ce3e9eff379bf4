-- Every current payment in date order, with its position and the revenue so far.
WITH current AS (
    SELECT DISTINCT payment_id, account_id, payment_date, payment_usd
    FROM payment_ledger
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY payment_id)
)
SELECT
    row_number() OVER running AS position,
    payment_id,
    account_id,
    payment_date,
    payment_usd,
    CAST(coalesce(sum(payment_usd) OVER running, 0) AS DECIMAL(38, 6)) AS running_usd
FROM current
WINDOW running AS (ORDER BY payment_date NULLS LAST, payment_id ROWS UNBOUNDED PRECEDING)
