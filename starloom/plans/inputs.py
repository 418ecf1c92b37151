"""The project's inputs under one data folder, and the staged and star tables derived
from them, built lazily as DataFrames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import star
from starloom.sources.staging import Staged, stage_table
from starloom.sources.tables import read_table
from starloom.specs import STAGING_EVENTS, STAGING_SONGS


class Inputs:
    """Parsed log (``listen_log``) and catalogue (``song_catalog``) under ``data_dir`` and
    everything the star schema derives from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def listen_log(self) -> DataFrame:
        return self.table("listen_log")

    @cached_property
    def song_catalog(self) -> DataFrame:
        return self.table("song_catalog")

    @cached_property
    def staging_events(self) -> Staged:
        return stage_table(self.listen_log, STAGING_EVENTS, passthrough=("src_file",))

    @cached_property
    def staging_songs(self) -> Staged:
        return stage_table(self.song_catalog, STAGING_SONGS)

    @cached_property
    def staged_events(self) -> DataFrame:
        return self.staging_events.accepted()

    @cached_property
    def staged_songs(self) -> DataFrame:
        return self.staging_songs.accepted()

    @cached_property
    def users(self) -> DataFrame:
        return star.build_users(self.staged_events)

    @cached_property
    def songs(self) -> DataFrame:
        return star.build_songs(self.staged_songs)

    @cached_property
    def artists(self) -> DataFrame:
        return star.build_artists(self.staged_songs)

    @cached_property
    def catalogue(self) -> DataFrame:
        return star.song_catalogue(self.songs, self.artists)

    # Staging checks each row on its own and keeps text unchanged, so a condition on raw
    # text columns (or on a column being null) selects the same staged rows whether it is
    # applied before staging or after. Applying it to the raw table lets the Parquet scan
    # skip data; after staging it could not be pushed below the checks.

    @cached_property
    def match_candidates(self) -> DataFrame:
        """Staged records that can match the catalogue: song, artist and length present."""
        raw = self.listen_log.where(
            F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull()
        )
        return stage_table(raw, STAGING_EVENTS, passthrough=("src_file",)).accepted()

    @cached_property
    def song_page_staging(self) -> Staged:
        """Staging of song-play records only (page 'NextSong')."""
        raw = self.listen_log.where(F.col("page") == F.lit(star.SONG_PAGE))
        return stage_table(raw, STAGING_EVENTS, passthrough=("src_file",))

    @cached_property
    def songplays(self) -> DataFrame:
        return star.build_songplays(self.match_candidates, self.catalogue)
