"""Raw JSON loads: against their DuckDB statements, and on small hand-made files."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from starloom.plans import jobs, loads_sql

FOLDERS = ["sf0.001", "sf0.01", "odd"]
GENERATED = {"stagingEventId", "staging_song_id"}

CASES = [
    ("load_staging_events", loads_sql.LOAD_STAGING_EVENTS_SQL),
    ("load_events_literal_keys", loads_sql.LOAD_EVENTS_LITERAL_KEYS_SQL),
    ("load_events_by_jsonpaths", loads_sql.LOAD_EVENTS_BY_JSONPATHS_SQL),
    ("load_staging_songs", loads_sql.LOAD_STAGING_SONGS_SQL),
    ("load_audit_by_file", loads_sql.LOAD_AUDIT_BY_FILE_SQL),
    ("load_staging", loads_sql.LOAD_STAGING_SQL),
    ("json_key_variants", loads_sql.JSON_KEY_VARIANTS_SQL),
    ("rejection_report", loads_sql.REJECTION_REPORT_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_load_matches_sql(spark, folder, name, sql):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    cols = [c for c in df.columns if c not in GENERATED]
    assert_same_rows(df, duck(path), sql, cols)


# Made-up log records for the test, one JSON object per line unless noted.
GOOD = {"artist": "Ada", "auth": "Logged In", "firstName": "Kim", "gender": "F", "itemInSession": 0,
        "lastName": "Lee", "length": 200.9, "level": "free", "location": "Oslo, OR-WA", "method": "PUT",
        "page": "NextSong", "registration": 1540919166796, "sessionId": 10, "song": "Dawn", "status": 200,
        "ts": 1546214399999, "userAgent": "agent", "userId": "7"}


def _line(**changes) -> str:
    record = dict(GOOD)
    for k, v in changes.items():
        if v is _DROP:
            record.pop(k, None)
        else:
            record[k] = v
    return json.dumps(record)


_DROP = object()


def _write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
