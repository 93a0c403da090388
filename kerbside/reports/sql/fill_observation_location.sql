WITH noted AS (
    SELECT observer, started, min(location) AS location
    FROM timed_observations WHERE location IS NOT NULL AND started IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT o.*, CASE WHEN n.started >= o.started - INTERVAL 6 HOUR THEN n.location END AS recent
    FROM timed_observations o ASOF LEFT JOIN noted n ON o.observer = n.observer AND o.started >= n.started
)
SELECT id, observer, started AS started_at, coalesce(location, recent) AS location,
    CASE WHEN paired.location IS NOT NULL THEN 'own'
        WHEN recent IS NOT NULL THEN 'carried' ELSE 'none' END AS location_source
FROM paired
