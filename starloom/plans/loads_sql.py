"""The raw JSON loads stated in DuckDB SQL over ``log_lines``, ``song_files`` and
``log_jsonpaths``: framing, key matching, number parsing and the rejection rules, written
out column by column."""

# Log columns: (name, kind, width or range). Kinds: text, whole, small (16-bit), big, digits.
EVENT_COLUMNS = [
    ("artist", "text", 500), ("auth", "text", 20), ("firstName", "text", 500), ("gender", "text", 1),
    ("itemInSession", "small", None), ("lastName", "text", 500), ("length", "whole", None),
    ("level", "text", 10), ("location", "text", 500), ("method", "text", 20), ("page", "text", 500),
    ("registration", "whole", None), ("sessionId", "big", None), ("song", "text", 256),
    ("status", "small", None), ("ts", "big", None), ("userAgent", "text", 500), ("userId", "digits", None),
]
SONG_COLUMNS = [
    ("num_songs", "int", None), ("artist_id", "text", 20), ("artist_latitude", "whole", None),
    ("artist_longitude", "whole", None), ("artist_location", "text", 500), ("artist_name", "text", 500),
    ("song_id", "text", 20), ("title", "text", 500), ("duration", "whole", None), ("year", "small", None),
]
SONG_REQUIRED = {"num_songs", "artist_id", "artist_name", "song_id", "title", "duration", "year"}
NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def _value_by_key(text: str, name: str, mode: str) -> str:
    if mode == "insensitive":
        key = f"list_filter(try(json_keys({text})), lambda k: lower(k) = '{name.lower()}')[1]"
    elif mode == "lower":
        key = f"list_filter(try(json_keys({text})), lambda k: k = '{name.lower()}')[1]"
    else:
        raise ValueError(mode)
    return f"try(json_extract_string({text}, '$.\"' || {key} || '\"'))"


def _typed(columns, required=frozenset()):
    select, nan, oor, wide, missing = [], [], [], [], []
    for name, kind, arg in columns:
        c = f'"{name}"'
        if kind == "text":
            select.append(f"{c} AS {c}")
            wide.append(f"coalesce(strlen({c}) > {arg}, false)")
            if name in required:
                missing.append(f"{c} IS NULL")
        elif kind == "digits":
            select.append(f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,18}}') THEN CAST({c} AS BIGINT) END AS {c}")
            nan.append(f"coalesce({c} <> '' AND NOT regexp_full_match({c}, '[0-9]+'), false)")
            oor.append(f"coalesce(regexp_full_match({c}, '[0-9]{{19,}}'), false)")
        else:
            t = f"nullif(trim({c}), '')"
            v = f"trunc(TRY_CAST({t} AS DOUBLE))"
            nan.append(f"coalesce(NOT regexp_full_match({t}, '{NUMBER}'), false)")
            if name in required:
                missing.append(f"{t} IS NULL")
            if kind == "whole":
                select.append(f"CAST({v} AS DECIMAL(18,0)) AS {c}")
            elif kind == "small":
                select.append(f"CAST({v} AS SMALLINT) AS {c}")
                oor.append(f"coalesce({v} < -32768 OR {v} > 32767, false)")
            elif kind == "int":
                select.append(f"CAST({v} AS INTEGER) AS {c}")
                oor.append(f"coalesce({v} < -2147483648 OR {v} > 2147483647, false)")
            else:
                select.append(f"CAST({v} AS BIGINT) AS {c}")

    def any_of(xs):
        return " OR ".join(xs) if xs else "false"

    reason = (
        "CASE WHEN framing IS NOT NULL THEN framing "
        f"WHEN {any_of(missing)} THEN 'missing_required' WHEN {any_of(nan)} THEN 'not_a_number' "
        f"WHEN {any_of(oor)} THEN 'out_of_range' WHEN {any_of(wide)} THEN 'too_wide' END"
    )
    return select, reason


def _checked(source: str, text_col: str, keep: str, columns, mode: str, required=frozenset(), paths=None) -> str:
    framing = (f"CASE WHEN {text_col} IS NULL OR trim({text_col}) = '' THEN 'empty' "
               f"WHEN NOT (json_valid({text_col}) AND try(json_type({text_col})) = 'OBJECT') THEN 'malformed' END")
    # Only well-framed texts are read; the others give nulls and keep their framing verdict.
    ok_text = f"(CASE WHEN framing IS NULL THEN {text_col} END)"
    if paths is None:
        extracted = ", ".join(f"{_value_by_key(ok_text, n, mode)} AS \"{n}\"" for n, _, _ in columns)
    else:
        extracted = paths.replace("__TEXT__", ok_text)
    select, reason = _typed(columns, required)
    return f"""
checked AS (
  SELECT {keep}, {', '.join(select)}, {reason} AS reason
  FROM (SELECT {keep}, framing, {extracted}
        FROM (SELECT *, {framing} AS framing FROM {source}))
)"""


def _events_checked(mode: str) -> str:
    return _checked("log_lines", "line", "src_file, line_no", EVENT_COLUMNS, mode)


EVENT_NAMES = ", ".join(f'"{n}"' for n, _, _ in EVENT_COLUMNS)
SONG_NAMES = ", ".join(f'"{n}"' for n, _, _ in SONG_COLUMNS)

LOAD_STAGING_EVENTS_SQL = f"WITH {_events_checked('insensitive')} SELECT {EVENT_NAMES} FROM checked WHERE reason IS NULL"
LOAD_EVENTS_LITERAL_KEYS_SQL = f"WITH {_events_checked('lower')} SELECT {EVENT_NAMES} FROM checked WHERE reason IS NULL"

_PATH_ROW = "paths AS (SELECT " + ", ".join(
    "max(CASE WHEN column_name = '" + n + "' THEN '$.\"' || regexp_extract(json_path, '\\$\\[''(.*)''\\]', 1)"
    + " || '\"' END) AS \"p_" + n + "\""
    for n, _, _ in EVENT_COLUMNS
) + " FROM log_jsonpaths)"
_PATHS = ", ".join(f'try(json_extract_string(__TEXT__, "p_{n}")) AS "{n}"' for n, _, _ in EVENT_COLUMNS)
LOAD_EVENTS_BY_JSONPATHS_SQL = (
    f"WITH {_PATH_ROW}, "
    f"{_checked('(SELECT * FROM log_lines CROSS JOIN paths)', 'line', 'src_file, line_no', EVENT_COLUMNS, 'insensitive', paths=_PATHS)} "
    f"SELECT {EVENT_NAMES} FROM checked WHERE reason IS NULL"
)

_SONGS_CHECKED = _checked("song_files", "body", "path", SONG_COLUMNS, "insensitive", SONG_REQUIRED)
LOAD_STAGING_SONGS_SQL = f"WITH {_SONGS_CHECKED} SELECT {SONG_NAMES} FROM checked WHERE reason IS NULL"

LOAD_AUDIT_BY_FILE_SQL = f"""WITH {_events_checked('insensitive')}
SELECT src_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       CAST(min(CASE WHEN reason IS NOT NULL THEN line_no END) AS INTEGER) AS first_rejected_line
FROM checked GROUP BY src_file"""

LOAD_STAGING_SQL = f"""WITH {_events_checked('insensitive')}, songs_checked AS (
  SELECT * FROM ({_SONGS_CHECKED.replace('checked AS (', '(', 1)}))
SELECT 'staging_events_table' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM checked
UNION ALL
SELECT 'staging_songs_table', count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL)
FROM songs_checked"""

JSON_KEY_VARIANTS_SQL = f"""
SELECT json_key, CASE lower(json_key) {' '.join(f"WHEN '{n.lower()}' THEN '{n}'" for n, _, _ in EVENT_COLUMNS)} END
         AS column_name, count(*) AS lines
FROM (SELECT DISTINCT line_no, src_file, unnest(json_keys(line)) AS json_key FROM log_lines
      WHERE json_valid(line) AND json_type(line) = 'OBJECT')
GROUP BY json_key"""

_EVENT_WIDTHS = [(n, w) for n, k, w in EVENT_COLUMNS if k == "text"]
_SONG_WIDTHS = [(n, w) for n, k, w in SONG_COLUMNS if k == "text"]


def _too_wide(widths) -> str:
    return " OR ".join(f'coalesce(strlen("{n}") > {w}, false)' for n, w in widths)


# First applicable reason of each parsed listen_log row and song_catalog row.
_PARSED_REASONS = f"""
listen_reasons AS (
  SELECT CASE
    WHEN userId <> '' AND NOT regexp_full_match(userId, '[0-9]+') THEN 'not_a_number'
    WHEN regexp_full_match(userId, '[0-9]{{19,}}') OR itemInSession NOT BETWEEN -32768 AND 32767
      OR status NOT BETWEEN -32768 AND 32767 THEN 'out_of_range'
    WHEN {_too_wide(_EVENT_WIDTHS)} THEN 'too_wide' END AS reason
  FROM listen_log
),
catalog_reasons AS (
  SELECT CASE
    WHEN num_songs IS NULL OR artist_id IS NULL OR artist_name IS NULL OR song_id IS NULL OR title IS NULL
      OR duration IS NULL OR year IS NULL THEN 'missing_required'
    WHEN num_songs NOT BETWEEN -2147483648 AND 2147483647 OR year NOT BETWEEN -32768 AND 32767 THEN 'out_of_range'
    WHEN {_too_wide(_SONG_WIDTHS)} THEN 'too_wide' END AS reason
  FROM song_catalog
)"""

REJECTION_REPORT_SQL = f"""WITH {_events_checked('insensitive')}, songs_checked AS (
  SELECT * FROM ({_SONGS_CHECKED.replace('checked AS (', '(', 1)})), {_PARSED_REASONS}
SELECT 'listen_log' AS table_name, reason, count(*) AS rejected FROM listen_reasons WHERE reason IS NOT NULL GROUP BY 2
UNION ALL SELECT 'song_catalog', reason, count(*) FROM catalog_reasons WHERE reason IS NOT NULL GROUP BY 2
UNION ALL SELECT 'log_lines', reason, count(*) FROM checked WHERE reason IS NOT NULL GROUP BY 2
UNION ALL SELECT 'song_files', reason, count(*) FROM songs_checked WHERE reason IS NOT NULL GROUP BY 2"""
