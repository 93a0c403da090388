-- The rows that have an observer and both times, and are not deletions.
SELECT * FROM timed_observations
WHERE action IS DISTINCT FROM 'Delete' AND observer IS NOT NULL AND started IS NOT NULL AND ended IS NOT NULL
