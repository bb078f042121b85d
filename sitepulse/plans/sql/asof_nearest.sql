-- For each meter row and horizon, the same series' row nearest t0 + minutes
-- within the tolerance, the later row on a tie.
WITH m AS (SELECT site_id, device, ts, value FROM sensor_history WHERE metric = 'presentvalue'),
p AS (
  SELECT m.site_id, m.device, m.ts AS t0, h.horizon, m.ts + to_minutes(h.minutes) AS req,
         h.tolerance_min AS tol
  FROM m CROSS JOIN horizons h),
c AS (
  SELECT p.*, d.ts AS t1,
         row_number() OVER (PARTITION BY p.site_id, p.device, p.t0, p.horizon
                            ORDER BY abs(epoch_us(d.ts) - epoch_us(p.req)), d.ts DESC) AS rk
  FROM p JOIN m d
    ON d.site_id = p.site_id AND d.device = p.device
   AND d.ts BETWEEN p.req - to_minutes(p.tol) AND p.req + to_minutes(p.tol))
SELECT site_id, device, t0::TIMESTAMP AS t0, horizon, req::TIMESTAMP AS t1_requested,
       t1::TIMESTAMP AS t1_actual
FROM c WHERE rk = 1
