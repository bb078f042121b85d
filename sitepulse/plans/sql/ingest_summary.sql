-- Documents per site, event hour and device, with the site's devices in that hour.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ts) AS _k FROM uplinks) WHERE _k = 1),
t AS (
  SELECT d.*, coalesce(CASE WHEN regexp_full_match(EventEnqueuedUtcTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(EventEnqueuedUtcTime, '(Z|[+-]\d{2}:\d{2})$') THEN EventEnqueuedUtcTime ELSE EventEnqueuedUtcTime || '+00:00' END AS TIMESTAMPTZ) END, CASE WHEN regexp_full_match(ReceivedTimeStamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(ReceivedTimeStamp, '(Z|[+-]\d{2}:\d{2})$') THEN ReceivedTimeStamp ELSE ReceivedTimeStamp || '+00:00' END AS TIMESTAMPTZ) END, CASE WHEN regexp_full_match(HandledTimeStamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(HandledTimeStamp, '(Z|[+-]\d{2}:\d{2})$') THEN HandledTimeStamp ELSE HandledTimeStamp || '+00:00' END AS TIMESTAMPTZ) END) AS event_time,
         CASE WHEN CASE WHEN regexp_full_match(EventEnqueuedUtcTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(EventEnqueuedUtcTime, '(Z|[+-]\d{2}:\d{2})$') THEN EventEnqueuedUtcTime ELSE EventEnqueuedUtcTime || '+00:00' END AS TIMESTAMPTZ) END IS NOT NULL THEN 'EventEnqueuedUtcTime'
              WHEN CASE WHEN regexp_full_match(ReceivedTimeStamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(ReceivedTimeStamp, '(Z|[+-]\d{2}:\d{2})$') THEN ReceivedTimeStamp ELSE ReceivedTimeStamp || '+00:00' END AS TIMESTAMPTZ) END IS NOT NULL THEN 'ReceivedTimeStamp'
              WHEN CASE WHEN regexp_full_match(HandledTimeStamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(HandledTimeStamp, '(Z|[+-]\d{2}:\d{2})$') THEN HandledTimeStamp ELSE HandledTimeStamp || '+00:00' END AS TIMESTAMPTZ) END IS NOT NULL THEN 'HandledTimeStamp' END AS time_source
  FROM d),
h AS (
  SELECT site_id, date_trunc('hour', event_time::TIMESTAMP) AS hour, device,
         count(*)::BIGINT AS n_docs, max(event_time)::TIMESTAMP AS last_event
  FROM t WHERE event_time IS NOT NULL GROUP BY site_id, hour, device)
SELECT site_id, hour, device, n_docs,
       (count(*) OVER (PARTITION BY site_id, hour))::BIGINT AS n_devices, last_event
FROM h
