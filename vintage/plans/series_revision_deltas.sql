-- First and latest delivered count of revised series-months.
WITH d AS (SELECT DISTINCT series_id, month, passengers, loaded_at FROM monthly_counts)
SELECT series_id, month, arg_min_null(passengers, loaded_at) AS first_value,
       arg_max_null(passengers, loaded_at) AS latest_value,
       arg_max_null(passengers, loaded_at) - arg_min_null(passengers, loaded_at) AS delta
FROM d GROUP BY 1, 2 HAVING count(*) >= 2
