-- UTC calendar of every (site, bucket) as a forecasting anchor.
WITH k AS (SELECT DISTINCT site_id, ts::TIMESTAMP AS ts FROM sensor_history),
p AS (SELECT site_id, ts, hour(ts) AS h, isodow(ts) - 1 AS wd, month(ts) AS mo FROM k)
SELECT site_id, ts, h::INTEGER AS tf_hour, minute(ts)::INTEGER AS tf_minute, wd::INTEGER AS tf_weekday,
       mo::INTEGER AS tf_month, dayofyear(ts)::INTEGER AS tf_dayofyear,
       weekofyear(ts)::INTEGER AS tf_weekofyear, (wd >= 5)::INTEGER AS tf_is_weekend,
       (h BETWEEN 8 AND 18 AND wd <= 4)::INTEGER AS tf_is_workhour,
       sin(2 * pi() * h / 24) AS tf_hour_sin, cos(2 * pi() * h / 24) AS tf_hour_cos,
       sin(2 * pi() * wd / 7) AS tf_dow_sin, cos(2 * pi() * wd / 7) AS tf_dow_cos,
       sin(2 * pi() * (mo - 1) / 12) AS tf_mon_sin, cos(2 * pi() * (mo - 1) / 12) AS tf_mon_cos
FROM p
