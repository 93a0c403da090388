SELECT quartername, attribute, count(*) AS value_count, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean,
    stddev_samp(v) AS std_dev, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3
FROM (SELECT quartername, COLUMNS('^age$|consumption$|^allergycount$|mth$|^meas_')::DOUBLE FROM patients)
UNPIVOT (v FOR attribute IN (COLUMNS(* EXCLUDE (quartername))))
WHERE isfinite(v)
GROUP BY ALL
