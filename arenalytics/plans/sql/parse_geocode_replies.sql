WITH r AS (
    SELECT reply_id, request_key, CAST(body AS JSON) AS j
    FROM lookup_replies
    WHERE service = 'geocode' AND http_status = 200 AND body IS NOT NULL
), c AS (
    SELECT *, CAST(json_extract(j, '$.address_components') AS STRUCT(long_name VARCHAR, types VARCHAR[])[]) AS comps
    FROM r
)
SELECT reply_id, request_key,
       json_extract_string(j, '$.address') AS formatted_address,
       CAST(json_extract(j, '$.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(j, '$.longitude') AS DOUBLE) AS longitude,
       list_filter(comps, lambda x: list_contains(x.types, 'postal_code'))[1].long_name AS postal_code,
       list_filter(comps, lambda x: list_contains(x.types, 'locality'))[1].long_name AS city,
       list_filter(comps, lambda x: list_contains(x.types, 'administrative_area_level_2'))[1].long_name AS department,
       list_filter(comps, lambda x: list_contains(x.types, 'administrative_area_level_1'))[1].long_name AS region,
       list_filter(comps, lambda x: list_contains(x.types, 'country'))[1].long_name AS country
FROM c
