-- with: plays, songs_first, artists_first, catalog, upsert_fact, user_versions
SELECT f.start_time, f.user_id, f.song_id, f.artist_id, f.session_id, f.location, f.user_agent, v.version AS user_version,
       v.first_name, v.last_name, v.gender, v.level
FROM upsert_fact f LEFT JOIN user_versions v
  ON v.user_id = f.user_id AND v.valid_from <= f.start_time AND (v.valid_to > f.start_time OR v.valid_to IS NULL)
