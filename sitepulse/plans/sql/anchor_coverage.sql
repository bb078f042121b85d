-- Number of distinct horizons with a label for each anchor.
WITH m AS (SELECT site_id, ts, value FROM sensor_history
           WHERE device = 'LT_05-01' AND metric = 'presentvalue'),
p AS (
  SELECT m.site_id, m.ts AS t0, m.value AS c0, h.horizon, m.ts + to_minutes(h.minutes) AS req,
         h.tolerance_min AS tol
  FROM m CROSS JOIN horizons h),
c AS (
  SELECT p.*, d.ts AS t1, d.value AS c1,
         row_number() OVER (PARTITION BY p.site_id, p.t0, p.horizon
                            ORDER BY abs(epoch_us(d.ts) - epoch_us(p.req)), d.ts DESC) AS rk
  FROM p JOIN m d
    ON d.site_id = p.site_id AND d.ts BETWEEN p.req - to_minutes(p.tol) AND p.req + to_minutes(p.tol)),
ft AS (
  SELECT site_id, t0, horizon, req AS t1_requested, t1 AS t1_actual,
         CASE WHEN t1 = req THEN 'exact' ELSE 'approx' END AS match_type,
         (epoch_us(t1) - epoch_us(t0)) / 3600000000.0 AS duration_h, c1 - c0 AS cons,
         c0 AS counter_t0, c1 AS counter_t1
  FROM c
  WHERE rk = 1 AND c0 IS NOT NULL AND c1 IS NOT NULL AND t1 > t0)
SELECT site_id, t0::TIMESTAMP AS t0, count(DISTINCT horizon)::BIGINT AS cnt
FROM ft GROUP BY site_id, t0
