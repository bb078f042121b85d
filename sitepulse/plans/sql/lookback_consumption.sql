-- Lag features: consumption and rate since the meter row nearest t0 - minutes
-- within the tolerance (earlier row on a tie); one row per anchor and horizon.
WITH m AS (SELECT site_id, ts, value FROM sensor_history
           WHERE device = 'LT_05-01' AND metric = 'presentvalue'),
p AS (
  SELECT m.site_id, m.ts AS t0, m.value AS c0, h.horizon, m.ts - to_minutes(h.minutes) AS req,
         h.tolerance_min AS tol
  FROM m CROSS JOIN horizons h),
c AS (
  SELECT p.*, d.ts AS tp, d.value AS cp,
         row_number() OVER (PARTITION BY p.site_id, p.t0, p.horizon
                            ORDER BY abs(epoch_us(d.ts) - epoch_us(p.req)), d.ts) AS rk
  FROM p JOIN m d
    ON d.site_id = p.site_id AND d.ts BETWEEN p.req - to_minutes(p.tol) AND p.req + to_minutes(p.tol)),
best AS (SELECT * FROM c WHERE rk = 1)
SELECT p.site_id, p.t0::TIMESTAMP AS t0, p.horizon, b.tp::TIMESTAMP AS t_prev,
       CASE WHEN b.cp IS NOT NULL AND p.c0 IS NOT NULL AND b.tp < p.t0 THEN p.c0 - b.cp END AS cons_prev,
       CASE WHEN b.cp IS NOT NULL AND p.c0 IS NOT NULL AND b.tp < p.t0
            THEN (p.c0 - b.cp) / ((epoch_us(p.t0) - epoch_us(b.tp)) / 3600000000.0) END AS cons_rate_prev
FROM p LEFT JOIN best b ON b.site_id = p.site_id AND b.t0 = p.t0 AND b.horizon = p.horizon
