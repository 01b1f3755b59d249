SELECT Id AS id, IdParty AS id_party, IdDevice AS id_device, PartySourceDb AS party_source_db,
       "Start" AS "start", "End" AS "end", Area AS area, Server AS "Server",
       GameValue AS game_value, GameModeValue AS game_mode_value, DifficultyValue AS difficulty_value,
       Duration AS duration, State AS state, PlayerCount AS player_count, PlayerName AS player_name,
       PlayerEmail AS player_email, Device AS device, RelPartySourceDb AS rel_party_source_db,
       Location AS location, CommonScore AS common_score, IdLocation AS id_location,
       TypeGroup AS type_group, Language_slloc AS language_slloc, PartySourceId AS party_source_id,
       RelPartySourceId AS "RelPartySourceId", "Comment"
FROM play_sessions
