-- Paris-time calendar of every (site, bucket), with cyclical encodings.
WITH k AS (SELECT DISTINCT site_id, ts FROM sensor_history),
l AS (SELECT site_id, ts, timezone('Europe/Paris', ts) AS wall FROM k),
p AS (SELECT site_id, ts, hour(wall) AS h, isodow(wall) - 1 AS wd, month(wall) AS mo FROM l)
SELECT site_id, ts::TIMESTAMP AS ts, h::INTEGER AS tf_hour, wd::INTEGER AS tf_weekday,
       mo::INTEGER AS tf_month, (wd >= 5)::INTEGER AS tf_is_weekend,
       (h BETWEEN 8 AND 19)::INTEGER AS tf_is_workhour,
       sin(2 * pi() * h / 24) AS tf_hour_sin, cos(2 * pi() * h / 24) AS tf_hour_cos,
       sin(2 * pi() * wd / 7) AS tf_dow_sin, cos(2 * pi() * wd / 7) AS tf_dow_cos,
       sin(2 * pi() * (mo - 1) / 12) AS tf_mon_sin, cos(2 * pi() * (mo - 1) / 12) AS tf_mon_cos
FROM p
