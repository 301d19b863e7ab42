-- Per service: first change, last completion, finished and hours.
SELECT service_id, start_ts, end_ts, end_ts IS NOT NULL AS finished,
       date_diff('microsecond', start_ts, end_ts) / 3600000000.0 AS hours
FROM lifecycle
