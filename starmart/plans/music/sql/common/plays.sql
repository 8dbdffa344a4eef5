SELECT * FROM listen_log WHERE page = 'NextSong'
