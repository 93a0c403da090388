WITH delays AS (
    SELECT 'shift_reports' AS table_name, received_at::DATE - filed::DATE AS delay FROM timed_shifts
    UNION ALL
    SELECT 'observations', received_at::DATE - started::DATE FROM timed_observations
)
SELECT DISTINCT table_name, delay::INT AS delay_days,
    count(*) OVER (PARTITION BY table_name, delay) AS row_count,
    cume_dist() OVER (PARTITION BY table_name ORDER BY delay) AS arrived_share
FROM delays
WHERE delay IS NOT NULL
