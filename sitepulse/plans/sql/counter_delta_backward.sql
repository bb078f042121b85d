-- Consumption and seconds since the previous non-null reading of each LT meter.
WITH r AS (
  SELECT site_id, device, ts, value FROM sensor_history
  WHERE metric = 'presentvalue' AND device LIKE 'LT%'),
p AS (
  SELECT *, last_value(value IGNORE NULLS) OVER w AS pv,
         last_value(CASE WHEN value IS NOT NULL THEN ts END IGNORE NULLS) OVER w AS pt
  FROM r WINDOW w AS (PARTITION BY site_id, device ORDER BY ts
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT site_id, device, ts::TIMESTAMP AS ts, value,
       CASE WHEN value IS NULL THEN NULL WHEN pv IS NULL THEN 0.0 ELSE value - pv END AS consumption,
       CASE WHEN value IS NULL THEN NULL WHEN pv IS NULL THEN 0
            ELSE round_even((epoch_us(ts) - epoch_us(pt)) / 1000000.0, 0) END::BIGINT AS duration_s
FROM p
