-- Meter intervals kept after dropping negative, empty and spiking ones; the
-- threshold is the site's linearly interpolated 0.999 quantile of all deltas.
WITH m AS (
  SELECT site_id, ts, value AS counter FROM sensor_history
  WHERE device = 'LT_05-01' AND metric = 'presentvalue' AND value IS NOT NULL),
i AS (
  SELECT site_id, ts, counter,
         lead(counter) OVER w - counter AS cons,
         (epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 3600000000.0 AS duration_h
  FROM m WINDOW w AS (PARTITION BY site_id ORDER BY ts)),
t AS (SELECT site_id, quantile_cont(cons, 0.999) AS threshold FROM i WHERE cons IS NOT NULL GROUP BY site_id)
SELECT i.site_id, i.ts::TIMESTAMP AS ts, counter, cons, duration_h, cons / duration_h AS cons_rate, threshold
FROM i JOIN t USING (site_id)
WHERE cons >= 0 AND duration_h > 0 AND cons <= threshold
