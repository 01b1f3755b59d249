WITH cleaned AS (
    SELECT Id AS id, IdParty AS id_party, IdDevice AS id_device, PartySourceDb AS party_source_db,
           "Start" AS "start", "End" AS "end", Area AS area, Server AS "Server",
           GameValue AS game_value, GameModeValue AS game_mode_value, DifficultyValue AS difficulty_value,
           Duration AS duration, State AS state, PlayerCount AS player_count, PlayerName AS player_name,
           PlayerEmail AS player_email, Device AS device, RelPartySourceDb AS rel_party_source_db,
           CASE WHEN Location = 'Lumen Str' THEN 'Lumen - Arena Centrale' ELSE Location END AS location,
           CommonScore AS common_score, IdLocation AS id_location, TypeGroup AS type_group,
           Language_slloc AS language_slloc, PartySourceId AS party_source_id,
           RelPartySourceId AS "RelPartySourceId", "Comment"
    FROM play_sessions
    WHERE Location IS NULL
       OR Location NOT IN ('Lab Interne', 'Site Démonstration', 'Salon Pro Essai', 'Caserne Essai',
                           'Atelier QA', 'Cinéma Prototype', 'Parc Vitrine')
)
, r AS (
    SELECT *, CAST(body AS JSON) AS j FROM lookup_replies WHERE service = 'geocode'
), c AS (
    SELECT *, (http_status = 429 OR http_status BETWEEN 500 AND 599) AS retryable,
           (http_status = 200 AND body IS NOT NULL AND coalesce(length(json_extract_string(j, '$.address')) > 0, false)) AS usable,
           CAST(json_extract(j, '$.address_components') AS STRUCT(long_name VARCHAR, types VARCHAR[])[]) AS comps
    FROM r
), fin AS (
    SELECT request_key, max(reply_id) FILTER (WHERE NOT retryable) AS final_reply_id FROM c GROUP BY 1
), places AS (
    SELECT c.request_key AS address,
           json_extract_string(c.j, '$.address') AS formatted_address,
           CAST(json_extract(c.j, '$.latitude') AS DOUBLE) AS latitude,
           CAST(json_extract(c.j, '$.longitude') AS DOUBLE) AS longitude,
           list_filter(comps, lambda x: list_contains(x.types, 'postal_code'))[1].long_name AS postal_code,
           list_filter(comps, lambda x: list_contains(x.types, 'locality'))[1].long_name AS city,
           list_filter(comps, lambda x: list_contains(x.types, 'administrative_area_level_2'))[1].long_name AS department,
           list_filter(comps, lambda x: list_contains(x.types, 'administrative_area_level_1'))[1].long_name AS region,
           list_filter(comps, lambda x: list_contains(x.types, 'country'))[1].long_name AS country
    FROM fin JOIN c ON c.reply_id = fin.final_reply_id
    WHERE c.usable
)
SELECT cl.*, p.formatted_address, p.latitude, p.longitude, p.postal_code, p.city, p.department, p.region, p.country
FROM cleaned cl
LEFT JOIN places p ON regexp_replace(cl.location, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = p.address
