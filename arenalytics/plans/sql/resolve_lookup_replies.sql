WITH r AS (
    SELECT *, CAST(body AS JSON) AS j FROM lookup_replies
), c AS (
    SELECT *,
           (http_status = 429 OR http_status BETWEEN 500 AND 599
            OR (service = 'admin' AND coalesce(CAST(json_extract(j, '$.status.value') AS INTEGER) IN (18, 19), false))) AS retryable,
           (http_status = 200 AND body IS NOT NULL AND CASE
                WHEN service = 'admin' THEN json_extract(j, '$.status') IS NULL OR CAST(json_extract(j, '$.status') AS VARCHAR) = 'null'
                ELSE coalesce(length(json_extract_string(j, '$.address')) > 0, false) END) AS usable
    FROM r
), k AS (
    SELECT service, request_key, count(*) AS attempts,
           max(reply_id) FILTER (WHERE NOT retryable) AS final_reply_id
    FROM c GROUP BY 1, 2
)
SELECT k.service, k.request_key, k.attempts, k.final_reply_id,
       CASE WHEN k.final_reply_id IS NULL THEN 'failed' WHEN c.usable THEN 'ok' ELSE 'not_found' END AS outcome
FROM k LEFT JOIN c ON c.reply_id = k.final_reply_id
