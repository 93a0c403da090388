WITH cells AS MATERIALIZED (
    SELECT record, name, CASE WHEN isfinite(v) THEN v END AS v
    FROM (
        SELECT row_number() OVER () AS record,
        COLUMNS('^age$|consumption$|^allergycount$|mth$|^meas_|^diag_(chronic|mental|depression|anxiety|drug)')::DOUBLE
        FROM patients
    ) UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (record))))
), pairs AS (
    SELECT a.name AS column_x, b.name AS column_y, a.v + 0 * b.v AS x, b.v + 0 * a.v AS y
    FROM cells a JOIN cells b ON a.record = b.record AND a.name < b.name
)
SELECT column_x, column_y, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY column_x, column_y
