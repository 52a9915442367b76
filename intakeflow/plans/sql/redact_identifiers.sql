-- Reply bodies and failure texts with NINO-shaped tokens masked, and the number masked.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body, exception FROM replies)
SELECT request_id,
       regexp_replace(body, '[A-Za-z]{2}[0-9]{6}[A-Za-z]', '<NINO>', 'g') AS body,
       regexp_replace(exception, '[A-Za-z]{2}[0-9]{6}[A-Za-z]', '<NINO>', 'g') AS exception,
       CAST(coalesce(len(regexp_extract_all(body, '[A-Za-z]{2}[0-9]{6}[A-Za-z]')), 0)
          + coalesce(len(regexp_extract_all(exception, '[A-Za-z]{2}[0-9]{6}[A-Za-z]')), 0) AS INTEGER) AS nino_tokens
FROM r
