"""Small made-up raw rows for rule tests (not real listening or arrival data)."""

from starmart.sources import raw

LOG_COLUMNS = [f.name for f in raw.LISTEN_LOG.fields]
SONG_COLUMNS = [f.name for f in raw.SONG_FILES.fields]


def log_row(**kw):
    base = dict(artist=None, auth="Logged In", firstName="Ann", gender="F", itemInSession=0, lastName="Lee",
                length=None, level="free", location="Town, ST", method="PUT", page="NextSong",
                registration=1.5e12, sessionId=1, song=None, status=200, ts=1541289601000, userAgent="ua",
                userId="1", log_file="log_data/2018/11/2018-11-04-events.json")
    base.update(kw)
    return tuple(base[c] for c in LOG_COLUMNS)


def song_row(**kw):
    base = dict(song_id="SO1", num_songs=1, artist_id="AR1", artist_latitude=None, artist_longitude=None,
                artist_location="", artist_name="Band", title="Tune", duration=100.0, year=0,
                file_name="song_data/A/A/A/TR1.json")
    base.update(kw)
    return tuple(base[c] for c in SONG_COLUMNS)


def log_frame(spark, rows):
    return spark.createDataFrame(rows, raw.LISTEN_LOG)


def song_frame(spark, rows):
    return spark.createDataFrame(rows, raw.SONG_FILES)
