"""Music listening model: a song catalog and an app activity log, modelled as a
star (songplays fact; songs, artists, users and time dimensions) in three load
styles, plus query-shaped lookup tables and usage reports.

Load styles ("variants"):

- ``upsert``: first record wins for songs and artists; users keep the names of
  their first play and the level of their last; one time row per play; every play
  is kept, with the first matching catalog song or NULL ids.
- ``lake``: one arbitrary record per id, written as partitioned Parquet; plays
  without a catalog match are dropped and several matches fan out.
- ``warehouse``: staging tables with whole-number durations and coordinates,
  distinct tuples as dimensions, a hash key on the fact, full refresh each run.
"""

VARIANTS = ("upsert", "lake", "warehouse")
