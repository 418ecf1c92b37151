"""Upkeep of stored tables, also when it stops midway."""

import glob
import os
from collections import Counter

import pytest
from conftest import assert_same_rows, data_dir, duck

from starloom.plans import activity_sql, jobs
from starloom.specs import ALL_SPECS

GENERATED = {"stagingEventId", "staging_song_id", "songplay_id"}


def contents(spark, database, specs):
    """All rows of the tables without generated ids."""
    return {
        s.name: Counter(tuple(str(r[c]) for c in s.input_names if c not in GENERATED) for r in spark.table(f"{database}.{s.name}").collect())
        for s in specs
    }


def test_erasure_matches_sql(spark):
    path = data_dir("sf0.01")
    assert_same_rows(jobs.erase_cancelled_listeners(spark, path), duck(path), activity_sql.ERASE_CANCELLED_LISTENERS_SQL)
