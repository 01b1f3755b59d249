WITH flags AS (
    SELECT
        State IN (15, 25) AS error_state,
        ("Start" = TIMESTAMP '1900-01-01 00:00:00') OR ("End" = TIMESTAMP '1900-01-01 00:00:00') AS placeholder_time,
        Duration IS NULL AS null_duration,
        Duration <= 0 AS non_positive_duration,
        Duration >= 3600 AS long_duration,
        Location IS NULL AS null_location,
        regexp_matches(Location, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$') AS blank_location,
        Location IN ('Lab Interne', 'Site Démonstration', 'Salon Pro Essai', 'Caserne Essai',
                     'Atelier QA', 'Cinéma Prototype', 'Parc Vitrine') AS test_site
    FROM play_sessions
), counts AS (
    SELECT 'total' AS rule, count(*) AS n FROM flags
    UNION ALL SELECT 'error_state', count(*) FILTER (WHERE error_state) FROM flags
    UNION ALL SELECT 'placeholder_time', count(*) FILTER (WHERE placeholder_time) FROM flags
    UNION ALL SELECT 'null_duration', count(*) FILTER (WHERE null_duration) FROM flags
    UNION ALL SELECT 'non_positive_duration', count(*) FILTER (WHERE non_positive_duration) FROM flags
    UNION ALL SELECT 'long_duration', count(*) FILTER (WHERE long_duration) FROM flags
    UNION ALL SELECT 'null_location', count(*) FILTER (WHERE null_location) FROM flags
    UNION ALL SELECT 'blank_location', count(*) FILTER (WHERE blank_location) FROM flags
    UNION ALL SELECT 'test_site', count(*) FILTER (WHERE test_site) FROM flags
)
SELECT rule, n AS rows, n / (SELECT count(*) FROM play_sessions) AS share FROM counts
