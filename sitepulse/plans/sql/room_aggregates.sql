-- Desk summary per site and bucket with a five-desk quorum.
WITH d AS (
  SELECT site_id, ts, metric,
         CASE WHEN metric = 'occupancy' AND value = 1 THEN 2.0 ELSE value END AS v
  FROM sensor_history WHERE device LIKE 'Desk%')
SELECT site_id, ts::TIMESTAMP AS ts,
       sum(v) FILTER (WHERE metric = 'occupancy') AS occupancy_sum,
       CASE WHEN count(v) FILTER (WHERE metric = 'temperature') >= 5
            THEN avg(v) FILTER (WHERE metric = 'temperature') END AS temperature_mean,
       CASE WHEN count(v) FILTER (WHERE metric = 'temperature') >= 5
            THEN stddev_pop(v) FILTER (WHERE metric = 'temperature') END AS temperature_std,
       CASE WHEN count(v) FILTER (WHERE metric = 'humidity') >= 5
            THEN avg(v) FILTER (WHERE metric = 'humidity') END AS humidity_mean,
       CASE WHEN count(v) FILTER (WHERE metric = 'humidity') >= 5
            THEN stddev_pop(v) FILTER (WHERE metric = 'humidity') END AS humidity_std
FROM d GROUP BY site_id, ts
