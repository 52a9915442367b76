-- Requests logged more than an hour after arrival, per log and UTC day of arrival.
WITH logs AS (
  SELECT DISTINCT 'intake_requests' AS table_name, request_id, received_at, logged_at FROM intake_requests
  UNION ALL SELECT DISTINCT 'account_queries', request_id, received_at, logged_at FROM account_queries
  UNION ALL SELECT DISTINCT 'claimant_checks', request_id, received_at, logged_at FROM claimant_checks
), lags AS (
  SELECT table_name, CAST(timezone('UTC', received_at) AS DATE) AS day,
         (epoch_us(logged_at) - epoch_us(received_at)) / 1000000.0 AS lag
  FROM logs
)
SELECT table_name, day, count(*) AS late_requests, max(lag) AS max_lag_seconds
FROM lags WHERE lag > 3600 GROUP BY table_name, day
