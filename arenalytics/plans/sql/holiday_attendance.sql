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
, pts AS (
    SELECT DISTINCT latitude, longitude FROM placed WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), rings AS (
    SELECT boundary_id, unnest(rings) AS ring FROM boundaries
), edges AS (
    SELECT boundary_id, ring[i].lon AS x1, ring[i].lat AS y1, ring[i + 1].lon AS x2, ring[i + 1].lat AS y2
    FROM rings, range(1, len(ring)) AS t(i)
), hits AS (
    SELECT p.latitude, p.longitude, e.boundary_id
    FROM pts p CROSS JOIN edges e
    GROUP BY p.latitude, p.longitude, e.boundary_id
    HAVING count(*) FILTER (WHERE ((e.y1 > p.latitude) <> (e.y2 > p.latitude))
        AND p.longitude < (e.x2 - e.x1) * (p.latitude - e.y1) / (e.y2 - e.y1) + e.x1) % 2 = 1
), owner AS (
    SELECT latitude, longitude, min(boundary_id) AS boundary_id FROM hits GROUP BY 1, 2
), rev AS (
    SELECT p.latitude, p.longitude, b.country_iso2, b.admin1_name
    FROM pts p
    LEFT JOIN owner o ON p.latitude = o.latitude AND p.longitude = o.longitude
    LEFT JOIN boundaries b ON b.boundary_id = o.boundary_id
), codes AS (
    SELECT country_iso2, admin1_name, iso_3166_2 FROM (
        SELECT *, row_number() OVER (PARTITION BY country_iso2, admin1_name
                                     ORDER BY rank, iso_3166_2 NULLS LAST) AS rn
        FROM subdivision_codes WHERE feature_code = 'ADM1') WHERE rn = 1
), subdivided AS (
    SELECT pl.*, r.country_iso2, c.iso_3166_2, r.admin1_name
    FROM placed pl
    LEFT JOIN rev r ON pl.latitude = r.latitude AND pl.longitude = r.longitude
    LEFT JOIN codes c ON r.country_iso2 = c.country_iso2 AND r.admin1_name = c.admin1_name
)
, flagged AS (
    SELECT s.*, CAST(year(s."end") AS INTEGER) AS year, dayname(s."end") AS weekday,
           lpad(CAST(hour(s."end") AS VARCHAR), 2, '0') || ':00' AS hour,
           CAST(s."end" AS DATE) AS date,
           coalesce((
               SELECT bool_or(h.subdivision IS NULL
                              OR (CASE WHEN strpos(h.subdivision, '-') > 0 THEN substr(h.subdivision, strpos(h.subdivision, '-') + 1) ELSE h.subdivision END)
                               = (CASE WHEN strpos(s.iso_3166_2, '-') > 0 THEN substr(s.iso_3166_2, strpos(s.iso_3166_2, '-') + 1) ELSE s.iso_3166_2 END))
               FROM holiday_calendar h
               WHERE h.country_iso2 = s.country_iso2 AND h.date = CAST(s."end" AS DATE)), false) AS is_holiday
    FROM subdivided s
)
SELECT year, location AS venue, is_holiday, count(*) AS players FROM flagged WHERE duration > 0 AND location IS NOT NULL AND year BETWEEN 2018 AND 2025 GROUP BY 1, 2, 3
