"""Command line: run one job.

    python -m starmart music-warehouse <input> <output> [--format json]
    spark-submit --module starmart states-cloud <input> <output>

Jobs: music-upsert, music-lake, music-warehouse, music-keyed, states-cloud,
states-local, songplays-stream, users-stream. For the streams, <input> is the
log folder and <output> the table folder; ``--checkpoint`` names the progress
folder and ``--songs`` the song records (songplays only).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starmart.plans.music import jobs as music_jobs
from starmart.plans.music.inputs import read_inputs
from starmart.plans.music.staging import stage_songs
from starmart.plans.states import jobs as states_jobs
from starmart.streaming.songplays import run_incremental_songplays
from starmart.streaming.users import run_incremental_users

BATCH = {
    "music-upsert": lambda s, a: music_jobs.run_music_star_upsert(s, a.input, a.output, a.format),
    "music-lake": lambda s, a: music_jobs.run_music_lake(s, a.input, a.output, a.format),
    "music-warehouse": lambda s, a: music_jobs.run_music_warehouse(s, a.input, a.output, a.format),
    "music-keyed": lambda s, a: music_jobs.run_keyed_tables(s, a.input, a.output, a.format).show(),
    "states-cloud": lambda s, a: states_jobs.run_states_star_cloud(
        s, a.input, a.output, "files" if a.format == "files" else "tables"),
    "states-local": lambda s, a: states_jobs.run_states_star_local(
        s, a.input, a.output, "files" if a.format == "files" else "tables"),
    "states-monthly": lambda s, a: states_jobs.refresh_states_star(
        s, a.input, a.output, a.months, "files" if a.format == "files" else "tables"),
}


def _month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description="Run one starmart job.")
    parser.add_argument("job", choices=[*BATCH, "songplays-stream", "users-stream"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--format", default="tables", choices=["tables", "json", "csv", "files"],
                        help="tables: one Parquet table per source; json (music), csv (music-keyed) or files (states): source files")
    parser.add_argument("--months", nargs="+", type=_month, help="yyyy-mm, for states-monthly; default: all")
    parser.add_argument("--checkpoint")
    parser.add_argument("--songs", help="root of the song records, for songplays-stream")
    parser.add_argument("--songs-format", default="tables", choices=["tables", "json"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"starmart {args.job}").getOrCreate()
    if args.job in BATCH:
        BATCH[args.job](spark, args)
    elif args.job == "songplays-stream":
        if not (args.checkpoint and args.songs):
            parser.error("songplays-stream needs --checkpoint and --songs")
        songs, _ = read_inputs(spark, args.songs, args.songs_format)
        run_incremental_songplays(spark, args.input, stage_songs(songs), args.output, args.checkpoint)
    else:
        if not args.checkpoint:
            parser.error("users-stream needs --checkpoint")
        run_incremental_users(spark, args.input, args.output, args.checkpoint)
    return 0


if __name__ == "__main__":
    sys.exit(main())
