-- Trailing mean, min and max of every series over [ts - minutes, ts] for all horizons.
SELECT a.site_id, a.device, a.metric, a.ts::TIMESTAMP AS ts, h.horizon,
       avg(b.value) AS prev_mean, min(b.value) AS prev_min, max(b.value) AS prev_max
FROM sensor_history a
CROSS JOIN horizons h
JOIN sensor_history b
  ON b.site_id = a.site_id AND b.device = a.device AND b.metric = a.metric
 AND b.ts BETWEEN a.ts - to_minutes(h.minutes) AND a.ts
GROUP BY a.site_id, a.device, a.metric, a.ts, h.horizon
