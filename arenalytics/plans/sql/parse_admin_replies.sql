WITH r AS (
    SELECT reply_id, request_key, http_status, CAST(body AS JSON) AS j FROM lookup_replies WHERE service = 'admin'
), c AS (
    SELECT *, CAST(json_extract(j, '$.status.value') AS INTEGER) AS sv, json_extract(j, '$.status') AS st FROM r
), o AS (
    SELECT *, CASE WHEN http_status = 429 OR http_status BETWEEN 500 AND 599 OR sv IN (18, 19) THEN 'retry'
                   WHEN http_status <> 200 OR (st IS NOT NULL AND CAST(st AS VARCHAR) <> 'null') THEN 'error'
                   ELSE 'ok' END AS outcome
    FROM c
)
SELECT reply_id, request_key, outcome,
       CASE WHEN outcome = 'ok' THEN json_extract_string(j, '$.countryCode') END AS country_iso2,
       CASE WHEN outcome = 'ok' THEN json_extract_string(j, '$.adminName1') END AS admin1_name,
       CASE WHEN outcome = 'ok' THEN json_extract_string(j, '$.geonames[0].adminCodes1.ISO3166_2') END AS iso_3166_2
FROM o
