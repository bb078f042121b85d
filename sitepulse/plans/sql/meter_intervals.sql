-- Forward intervals of each site's meter LT_05-01 (non-null readings only).
WITH m AS (
  SELECT site_id, ts, value AS counter FROM sensor_history
  WHERE device = 'LT_05-01' AND metric = 'presentvalue' AND value IS NOT NULL),
i AS (
  SELECT site_id, ts, counter,
         lead(counter) OVER w - counter AS cons,
         (epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 3600000000.0 AS duration_h
  FROM m WINDOW w AS (PARTITION BY site_id ORDER BY ts))
SELECT site_id, ts::TIMESTAMP AS ts, counter, cons, duration_h, cons / duration_h AS cons_rate FROM i
