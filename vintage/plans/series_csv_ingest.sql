-- Typed series of the latest file per name: valid records, the last one per month winning.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) AS rn
        FROM series_csv_files
    ) WHERE rn = 1
),
lines AS (
    SELECT file_name, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS line
    FROM (SELECT file_name, regexp_split_to_array(body, '\r\n|\r|\n') AS parts FROM latest)
),
recs AS (
    SELECT file_name, line_no, line,
           regexp_extract(line, '^ *([0-9]{4})-(0[1-9]|1[0-2]) *, *([0-9]+) *$', ['y', 'm', 'c']) AS g
    FROM lines WHERE line_no > 1 AND length(line) > 0
),
valid AS (
    SELECT file_name, line_no, make_date(CAST(g.y AS INTEGER), CAST(g.m AS INTEGER), 1) AS month,
           TRY_CAST(g.c AS BIGINT) AS passengers
    FROM recs WHERE g.y <> '' AND g.y <> '0000' AND TRY_CAST(g.c AS BIGINT) IS NOT NULL
)
SELECT file_name, month, arg_max(passengers, line_no) AS passengers
FROM valid GROUP BY 1, 2
