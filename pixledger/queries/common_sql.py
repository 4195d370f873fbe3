"""DuckDB fragments shared by the SQL statements against which the queries are tested."""

IMAGE_KEY_PATTERN = r"(?s)([^/]*/)(train|test)/(good|defective)/(.*\.jpg)"
LABEL = "(class = 'good')::BIGINT"
EVENT_ORDER = "lsn DESC, partition_no DESC, record_offset DESC"


def extract_number(text: str, pattern: str) -> str:
    """The first group of a pattern as a BIGINT."""
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS BIGINT)"


def extract_version(path: str, prefix: str = "version_") -> str:
    """The number with which a path ends."""
    return extract_number(path, prefix + r"(\d{1,18})/?$")


def path_to_prefix(path: str) -> str:
    """A logged path as a key prefix."""
    return f"nullif(trim({path}, '/'), '') || '/'"


def utc_day(instant: str) -> str:
    """The UTC date of an instant."""
    return f"timezone('UTC', {instant})::DATE"


def format_seoul_time(instant: str, layout: str = "%Y-%m-%d-%H:%M") -> str:
    """An instant as Seoul time."""
    return f"strftime(timezone('Asia/Seoul', {instant}), '{layout}')"


def parse_seoul_time(text: str, layout: str) -> str:
    """Seoul time as an instant, if the text has exactly the given layout."""
    parsed = f"try_strptime({text}, '{layout}')"
    return f"CASE WHEN strftime({parsed}, '{layout}') = {text} THEN timezone('Asia/Seoul', {parsed}) END"


def format_size(size: str) -> str:
    """A byte count with its unit."""
    power = f"least(5, (length(bin({size})) - 1) // 10)"
    unit = f"['B', 'KB', 'MB', 'GB', 'TB', 'PB'][{power} + 1]"
    return f"CASE WHEN {size} = 0 THEN '0B' ELSE round_even({size} / pow(1024, {power}), 2) || ' ' || {unit} END"


def _read_byte(offset: object) -> str:
    return f"TRY_CAST('0x' || hex(body[{offset} + 1:{offset} + 1]) AS BIGINT)"


def _read_uint(*offsets: object) -> str:
    terms = (
        f"{_read_byte(offset)} * {256**place}"
        for place, offset in enumerate(reversed(offsets))
    )
    return f"({' + '.join(terms)})"


def _read_int32(*offsets: int) -> str:
    return f"(({_read_uint(*offsets)} + {2**31}) % {2**32} - {2**31})"


def with_headers(rows: str) -> str:
    """The rows with the ``format``, ``width`` and ``height`` of their ``body``."""
    marker = _read_byte("pos + 1")
    is_frame = f"({marker} BETWEEN 192 AND 207 AND {marker} NOT IN (196, 200, 204))"
    return f"""(
        WITH RECURSIVE
        bodies AS (
            SELECT DISTINCT body, CASE WHEN hex(body[1:3]) = 'FFD8FF' THEN 'jpeg'
                                       WHEN hex(body[1:8]) = '89504E470D0A1A0A' THEN 'png'
                                       WHEN body[1:6] IN ('GIF87a'::BLOB, 'GIF89a'::BLOB) THEN 'gif'
                                       WHEN body[1:2] = 'BM'::BLOB THEN 'bmp' END AS format
            FROM {rows}),
        walk(body, pos) AS (
            SELECT body, 2::BIGINT FROM bodies WHERE format = 'jpeg'
            UNION ALL
            SELECT body, pos + CASE WHEN {marker} = 255 THEN 1
                                    WHEN {marker} = 1 OR {marker} BETWEEN 208 AND 216 THEN 2
                                    ELSE 2 + {_read_uint("pos + 2", "pos + 3")} END
            FROM walk WHERE {_read_byte("pos")} = 255 AND NOT {is_frame} AND {marker} NOT IN (217, 218)),
        frames AS (SELECT * FROM walk WHERE {_read_byte("pos")} = 255 AND {is_frame}),
        sides AS (
            SELECT body, format, CASE format
                WHEN 'jpeg' THEN [{_read_uint("pos + 7", "pos + 8")}, {_read_uint("pos + 5", "pos + 6")}]
                WHEN 'png' THEN [{_read_int32(16, 17, 18, 19)}, {_read_int32(20, 21, 22, 23)}]
                WHEN 'gif' THEN [{_read_uint(7, 6)}, {_read_uint(9, 8)}]
                WHEN 'bmp' THEN [{_read_int32(21, 20, 19, 18)}, abs({_read_int32(25, 24, 23, 22)})] END AS side,
                side[1] BETWEEN 1 AND 2147483647 AND side[2] BETWEEN 1 AND 2147483647 AS readable
            FROM bodies LEFT JOIN frames USING (body))
        SELECT r.*, format, if(readable, side[1], NULL)::INT AS width, if(readable, side[2], NULL)::INT AS height
        FROM {rows} r LEFT JOIN sides USING (body))"""


def select_images(objects: str) -> str:
    """The images among objects, with ``folder``, ``split``, ``class`` and ``name``."""
    return f"""(
        SELECT *, unnest(regexp_extract(object_key, '^{IMAGE_KEY_PATTERN}$', ['folder', 'split', 'class', 'name']))
        FROM {objects} WHERE regexp_full_match(object_key, '{IMAGE_KEY_PATTERN}'))"""


METADATA_COLUMNS = f"""{format_size("size_bytes")} AS Size, {format_seoul_time("modified_at")} AS LastModified,
               width || ' * ' || height AS Dimensions"""


def with_prefixes(objects: str) -> str:
    """Each object once for the empty ``prefix`` and once for every beginning of its key that ends in a slash."""
    ends = "range(length(object_key) + 1) IF n = 0 OR object_key[n] = '/'"
    return f"(SELECT * EXCLUDE (body), unnest([left(object_key, n) FOR n IN {ends}]) AS prefix FROM {objects})"


def join_folder_entries(folders: str, objects: str = "served_objects") -> str:
    """The rows of a table with a ``folder``, each joined to the annotation entries of that served folder."""
    return rf"""(
        WITH images AS MATERIALIZED (
            SELECT *, object_key[length(prefix) + 1:] AS rest, split_part(rest, '/', 1) AS type,
                   split_part(rest, '/', 2) AS class
            FROM {with_prefixes(with_headers(objects))}
            WHERE regexp_full_match(rest, '(?s)(train|test)/(good|defective)/.*\.jpg'))
        SELECT f.*, type, object_key AS FilePath, {LABEL} AS label_value, 'serving' AS Bucket, {METADATA_COLUMNS}
        FROM {folders} f JOIN images ON folder = prefix)"""


RAW_IMAGES = rf"""(
    SELECT *, split_part(file_path, '/', 2) AS class,
           {extract_number("trim(trim(split_part(split_part(file_path, '/', 3)[:-5], '(', -1), ')'), ' ')", r"^(\d{1,18})$")}
               AS file_number,
           printf('%s_%08d.jpg', class, file_number) AS file_name
    FROM raw_files WHERE regexp_full_match(file_path, 'raw_data/(good|defective)/[^/]*\.jpg'))"""

BOTH_BUCKETS = """(
    SELECT 'staging' AS bucket, * FROM staged_objects UNION ALL SELECT 'serving', * FROM served_objects)"""

SERVED_IMAGES = select_images("served_objects")

STAGED_WITH_FOLDER = """(
    SELECT *, split_part(object_key, '/', 1) || '/' AS folder FROM staged_objects WHERE contains(object_key, '/'))"""

ANNOUNCEMENTS = f"""(
    SELECT client_payload.folder_path,
           {parse_seoul_time("right(client_payload.message, 19)", "%Y-%m-%d %H:%M:%S")} AS sent_at
    FROM ready_outbox WHERE event_type = 'trigger_action')"""

EVENTS = """(
    WITH texts AS (SELECT *, try(decode(record_value)) AS text FROM change_records),
    documents AS MATERIALIZED (SELECT *, text::JSON AS j FROM texts WHERE json_valid(text)),
    keyed AS (SELECT *, j->>'op' AS op, if(op = 'd', j->'before'->'id', j->'after'->'id') AS key FROM documents)
    SELECT partition_no, record_offset, record_time, op, key::BIGINT AS id, (j->'source'->>'lsn')::BIGINT AS lsn,
           j->'after'->>'path' AS path, j->'before'->>'path' AS before_path,
           make_timestamptz((j->'after'->>'created_at')::BIGINT) AS created_at,
           make_timestamptz((j->'source'->>'ts_ms')::BIGINT * 1000) AS committed_at
    FROM keyed
    WHERE op IN ('c', 'r', 'u', 'd')
      AND json_type(key) LIKE '%BIGINT' AND json_type(j->'source'->'lsn') LIKE '%BIGINT')"""

LAST_EVENTS = f"(SELECT * FROM {EVENTS} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {EVENT_ORDER}) = 1)"
