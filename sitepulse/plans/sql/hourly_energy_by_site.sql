-- Energy per site and Paris wall-clock hour from the kept meter intervals.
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
  SELECT i.* FROM i JOIN t USING (site_id)
  WHERE cons >= 0 AND duration_h > 0 AND cons <= threshold)
SELECT site_id, date_trunc('hour', timezone('Europe/Paris', ts)) AS local_hour,
       sum(cons) AS energy, count(*)::BIGINT AS n_intervals, sum(duration_h) AS covered_h
FROM k GROUP BY ALL
