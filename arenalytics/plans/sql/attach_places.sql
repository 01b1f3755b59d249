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
, addresses AS (
    SELECT DISTINCT regexp_replace(location, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS address
    FROM cleaned
    WHERE location IS NOT NULL AND regexp_replace(location, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
), gaz AS (
    SELECT *, lower(regexp_replace(regexp_replace(source_address, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS k
    FROM gazetteer
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY k
            ORDER BY CASE WHEN country = 'France' THEN 0 ELSE 1 END, rank,
                     formatted_address NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
                     postal_code NULLS FIRST, city NULLS FIRST, department NULLS FIRST,
                     region NULLS FIRST, country NULLS FIRST) AS rn
        FROM gaz) WHERE rn = 1
), geocoded AS (
    SELECT a.address, b.formatted_address, b.latitude, b.longitude, b.postal_code, b.city,
           b.department, b.region, b.country
    FROM addresses a
    LEFT JOIN best b ON lower(regexp_replace(a.address, '[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) = b.k
), placed AS (
    SELECT c.*, g.formatted_address, g.latitude, g.longitude, g.postal_code, g.city,
           g.department, g.region, g.country
    FROM cleaned c
    LEFT JOIN geocoded g ON regexp_replace(c.location, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = g.address
)
SELECT * FROM placed
