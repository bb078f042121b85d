-- Reset segments of the kept meter rows: running count of counter decreases.
WITH m AS (
  SELECT site_id, ts, value AS counter FROM sensor_history
  WHERE device = 'LT_05-01' AND metric = 'presentvalue' AND value IS NOT NULL),
i AS (
  SELECT site_id, ts, counter,
         lead(counter) OVER w - counter AS cons,
         (epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 3600000000.0 AS duration_h
  FROM m WINDOW w AS (PARTITION BY site_id ORDER BY ts)),
t AS (SELECT site_id, quantile_cont(cons, 0.999) AS threshold FROM i WHERE cons IS NOT NULL GROUP BY site_id),
k AS (
  SELECT i.site_id, i.ts, counter FROM i JOIN t USING (site_id)
  WHERE cons >= 0 AND duration_h > 0 AND cons <= threshold),
f AS (
  SELECT *, CASE WHEN counter < lag(counter) OVER (PARTITION BY site_id ORDER BY ts) THEN 1 ELSE 0 END AS d
  FROM k)
SELECT site_id, ts::TIMESTAMP AS ts, counter,
       sum(d) OVER (PARTITION BY site_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS seg_id
FROM f
