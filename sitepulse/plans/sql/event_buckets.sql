-- Receive time floored (batch) and rounded half up (stream) to 10 minutes.
WITH d AS (SELECT DISTINCT id, ReceivedTimeStamp FROM uplinks),
r AS (SELECT id, CASE WHEN regexp_full_match(ReceivedTimeStamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(ReceivedTimeStamp, '(Z|[+-]\d{2}:\d{2})$') THEN ReceivedTimeStamp ELSE ReceivedTimeStamp || '+00:00' END AS TIMESTAMPTZ) END AS received FROM d)
SELECT id, received::TIMESTAMP AS received,
       make_timestamp((epoch_us(received) // 600000000) * 600000000) AS floor_ts,
       make_timestamp(((epoch_us(received) + 300000000) // 600000000) * 600000000) AS nearest_ts
FROM r WHERE received IS NOT NULL
