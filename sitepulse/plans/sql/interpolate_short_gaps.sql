-- Short gaps of desk temperature and humidity, Air and TempEx series filled
-- linearly in time when within 2 rows of a valid value.
WITH s AS (
  SELECT site_id, device, metric, ts, value,
         row_number() OVER (PARTITION BY site_id, device, metric ORDER BY ts) AS rn
  FROM sensor_history
  WHERE regexp_full_match(device || '_' || metric, '(Desk_.*_(temperature|humidity)|Air_.*|TempEx_.*)')),
n AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN rn END IGNORE NULLS) OVER wp AS p_rn,
    last_value(CASE WHEN value IS NOT NULL THEN epoch_us(ts) END IGNORE NULLS) OVER wp AS p_us,
    last_value(value IGNORE NULLS) OVER wp AS p_v,
    first_value(CASE WHEN value IS NOT NULL THEN rn END IGNORE NULLS) OVER wn AS n_rn,
    first_value(CASE WHEN value IS NOT NULL THEN epoch_us(ts) END IGNORE NULLS) OVER wn AS n_us,
    first_value(value IGNORE NULLS) OVER wn AS n_v
  FROM s
  WINDOW wp AS (PARTITION BY site_id, device, metric ORDER BY ts
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wn AS (PARTITION BY site_id, device, metric ORDER BY ts
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT site_id, device, metric, ts::TIMESTAMP AS ts,
       CASE WHEN value IS NOT NULL THEN value
            WHEN NOT (coalesce(rn - p_rn <= 2, false) OR coalesce(n_rn - rn <= 2, false)) THEN NULL
            WHEN p_rn IS NOT NULL AND n_rn IS NOT NULL
                 THEN p_v + (n_v - p_v) * ((epoch_us(ts) - p_us)::DOUBLE / (n_us - p_us)::DOUBLE)
            WHEN p_rn IS NOT NULL THEN p_v
            ELSE n_v END AS value
FROM n
