-- with: extract, song_listener
SELECT t.userId, t.firstName, t.lastName FROM song_listener t
JOIN (SELECT song FROM extract WHERE song IS NOT NULL GROUP BY song
      ORDER BY count(DISTINCT userId) DESC, song LIMIT 1) k USING (song)
