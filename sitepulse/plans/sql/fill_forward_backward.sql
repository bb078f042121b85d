-- Each series carried forward by at most 6 rows, then leading nulls filled backward.
WITH f AS (
  SELECT site_id, device, metric, ts, value,
         coalesce(value, last_value(value IGNORE NULLS) OVER (
             PARTITION BY site_id, device, metric ORDER BY ts
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) AS fwd,
         count(value) OVER (PARTITION BY site_id, device, metric ORDER BY ts
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen,
         first_value(value IGNORE NULLS) OVER (
             PARTITION BY site_id, device, metric ORDER BY ts
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_v
  FROM sensor_history)
SELECT site_id, device, metric, ts::TIMESTAMP AS ts,
       CASE WHEN seen = 0 THEN first_v ELSE fwd END AS filled
FROM f
