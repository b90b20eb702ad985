"""Reference SQL (DuckDB dialect) for the batch jobs, used as an independent check.

Each constant states in plain SQL what the job of the same name returns, over
views named after the landed tables.  Jobs whose result depends on parsing
JSON records of unknown shape (unquoted names, Java number text) have no entry
here; their tests compare with a brute-force model instead.
"""

from __future__ import annotations

# Java-style split: drop trailing separators, keep leading and inner empty fields.
_TEXT_TOKENS = r"""
lines AS (SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS v FROM text_lines),
split_lines AS (
  SELECT file_name, line_no,
         CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(v, ' '), ' ') END AS parts
  FROM lines),
tokens AS (
  SELECT file_name, line_no, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos,
         unnest(parts) AS word
  FROM split_lines)
"""

TOKENIZE_LINES_SQL = f"WITH {_TEXT_TOKENS} SELECT file_name, line_no, pos, word FROM tokens"

BATCH_WORD_COUNT_SQL = f"WITH {_TEXT_TOKENS} SELECT word, count(*) AS cnt FROM tokens GROUP BY word"

TOP_WORDS_SQL = f"""WITH {_TEXT_TOKENS},
counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM counts ORDER BY cnt DESC, word LIMIT 100"""

RUNNING_WORD_COUNT_SQL = f"""WITH {_TEXT_TOKENS}
SELECT file_name, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY file_name, line_no, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM tokens"""

_TRIPLE_PARTS = r"""
m AS (SELECT "partition", "offset", decode(value) AS line FROM triple_messages),
p AS (
  SELECT *, CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN ['']
                 WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
  FROM m),
q AS (
  SELECT *, CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS id
  FROM p),
r AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null_value' WHEN len(parts) < 3 THEN 'too_few_fields'
                 WHEN id IS NULL THEN 'bad_integer' END AS reason
  FROM q)
"""

PARSE_TRIPLES_SQL = f"""WITH {_TRIPLE_PARTS}
SELECT "partition", "offset", parts[1] AS name, parts[2] AS alias, id FROM r WHERE reason IS NULL"""

TRIPLE_REJECTS_SQL = f"""WITH {_TRIPLE_PARTS}
SELECT "partition", "offset", reason, line FROM r WHERE reason IS NOT NULL"""

TRIPLES_SQL_PROJECTION_SQL = f"WITH {_TRIPLE_PARTS} SELECT parts[1] AS name, parts[2] AS alias, id FROM r WHERE reason IS NULL"

SQL_RETRACT_STREAM_SQL = f"""WITH {_TRIPLE_PARTS}
SELECT true AS is_add, parts[1] AS name, parts[2] AS alias, id FROM r WHERE reason IS NULL"""

SQL_APPEND_STREAM_SQL = f"""WITH {_TRIPLE_PARTS}
SELECT parts[1] AS name, parts[2] AS alias, CAST(id AS BIGINT) AS id FROM r WHERE reason IS NULL"""

_SENSOR_PARTS = r"""
p AS (
  SELECT seq, value AS line,
         CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS parts
  FROM sensor_lines),
q AS (
  SELECT *, CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS ts,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
  FROM p),
r AS (
  SELECT *, CASE WHEN regexp_full_match(t3, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))')
                 THEN CAST(regexp_replace(t3, '[fFdD]$', '') AS DOUBLE) END AS temperature
  FROM q),
s AS (
  SELECT *, CASE WHEN len(parts) < 3 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_timestamp'
                 WHEN temperature IS NULL THEN 'bad_temperature' END AS reason
  FROM r)
"""

PARSE_SENSOR_LINES_SQL = f"""WITH {_SENSOR_PARTS}
SELECT seq, parts[1] AS name, ts, temperature FROM s WHERE reason IS NULL"""

SENSOR_REJECTS_SQL = f"WITH {_SENSOR_PARTS} SELECT seq, reason, line FROM s WHERE reason IS NOT NULL"

SENSOR_READINGS_BY_NAME_SQL = f"""WITH {_SENSOR_PARTS}
SELECT parts[1] AS name, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM s WHERE reason IS NULL GROUP BY parts[1]"""

SENSOR_RUNNING_COUNT_SQL = f"""WITH {_SENSOR_PARTS}
SELECT seq, CAST(seq % 4 AS INTEGER) AS bucket,
       count(*) OVER (PARTITION BY seq % 4 ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM s WHERE reason IS NULL"""

MERGED_COUNTS_SQL = f"""WITH {_SENSOR_PARTS},
saved AS (SELECT seq % 4 AS old_bucket, count(*) AS cnt FROM s WHERE reason IS NULL GROUP BY 1),
buckets AS (SELECT CAST(b AS INTEGER) AS bucket FROM range(3) t(b))
SELECT bucket, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS cnt
FROM buckets LEFT JOIN saved ON old_bucket % 3 = bucket GROUP BY bucket"""

# ---------------------------------------------------------------- change feed

_SCOPED = """
scoped AS (
  SELECT op, source.ts_ms AS commit_ms, source.file AS file, source.pos AS pos, source."row" AS row_idx,
         "before", "after"
  FROM change_events WHERE source.db = 'ctl' AND source."table" = 'filter_rules')
"""

SCOPE_CHANGES_SQL = f"WITH {_SCOPED} SELECT * FROM scoped"


def _decoded(ops: str, snapshot_as_insert: bool) -> str:
    snap = "WHEN 'r' THEN 0" if snapshot_as_insert else ""
    return f"""{_SCOPED},
chosen AS (
  SELECT *, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image FROM scoped WHERE op IN ({ops})),
imaged AS (
  SELECT *, CASE WHEN image IS NOT NULL AND json_valid(image) AND json_type(image) = 'OBJECT'
                 THEN image END AS obj
  FROM chosen),
typed AS (
  SELECT *, TRY_CAST(json_extract_string(obj, '$.id') AS INTEGER) AS id,
         TRY_CAST(json_extract_string(obj, '$.operator') AS INTEGER) AS operator
  FROM imaged),
decoded AS (
  SELECT id, CAST(CASE op WHEN 'c' THEN 0 WHEN 'u' THEN 1 WHEN 'd' THEN 2 {snap} END AS INTEGER) AS type,
         json_extract_string(obj, '$.source') AS source, json_extract_string(obj, '$.parameter') AS parameter,
         operator, json_extract_string(obj, '$.value') AS value, commit_ms, file, pos, row_idx
  FROM typed WHERE id IS NOT NULL AND operator IS NOT NULL)
"""


_DECODED = _decoded("'c', 'u', 'd'", False)
_DECODED_SNAPSHOT = _decoded("'c', 'u', 'd', 'r'", True)

DECODE_RULE_CHANGES_SQL = f"WITH {_DECODED} SELECT * FROM decoded"

DECODE_RULE_CHANGES_WITH_SNAPSHOT_SQL = f"WITH {_DECODED_SNAPSHOT} SELECT * FROM decoded"

RULE_CHANGE_REJECTS_SQL = f"""WITH {_DECODED}
SELECT file, pos, row_idx, op,
       CASE WHEN image IS NULL THEN 'no_image' WHEN obj IS NULL THEN 'bad_image'
            WHEN id IS NULL THEN 'null_id' ELSE 'null_operator' END AS reason,
       image
FROM typed WHERE id IS NULL OR operator IS NULL"""

RENDER_RULE_CHANGES_SQL = f"""WITH {_DECODED}
SELECT file, pos, row_idx,
       CAST(to_json({{'id': id, 'type': type, 'source': source, 'parameter': parameter,
                     'operator': operator, 'value': value}}) AS VARCHAR) AS text
FROM decoded"""

RULE_CHANGE_CAPTURE_SQL = f"WITH {_DECODED} SELECT DISTINCT * FROM decoded"


def _versions(decoded_cte: str) -> str:
    return f"""{decoded_cte},
distinct_changes AS (SELECT DISTINCT * FROM decoded),
versions AS (
  SELECT source, id, parameter, operator, value, commit_ms AS valid_from,
         lead(commit_ms) OVER (PARTITION BY source, id ORDER BY commit_ms, file, pos, row_idx) AS valid_to,
         file, pos, row_idx, type
  FROM distinct_changes)
"""


RULE_VERSIONS_SQL = f"""WITH {_versions(_DECODED)}
SELECT source, id, parameter, operator, value, valid_from, valid_to, file, pos, row_idx
FROM versions WHERE type IN (0, 1)"""

RULE_TABLE_SQL = f"""WITH {_versions(_DECODED)}
SELECT source, id, parameter, operator, value, valid_from AS since_ms
FROM versions WHERE type IN (0, 1) AND valid_to IS NULL"""

RULE_TABLE_WITH_SNAPSHOT_SQL = f"""WITH {_versions(_DECODED_SNAPSHOT)}
SELECT source, id, parameter, operator, value, valid_from AS since_ms
FROM versions WHERE type IN (0, 1) AND valid_to IS NULL"""

RULE_TABLE_AS_OF_SQL = f"""WITH {_versions(_DECODED)}
SELECT source, id, parameter, operator, value, valid_from AS since_ms
FROM versions
WHERE type IN (0, 1) AND valid_from <= 1772668800000
  AND (valid_to IS NULL OR 1772668800000 < valid_to)"""

RULE_TABLE_RETIRE_MOVED_SQL = f"""WITH {_DECODED},
with_before AS (
  SELECT d.*, 1 AS sub,
         CASE WHEN d.type = 1 THEN TRY_CAST(json_extract_string(s."before", '$.id') AS INTEGER) END AS b_id,
         CASE WHEN d.type = 1 THEN json_extract_string(s."before", '$.source') END AS b_source
  FROM (SELECT DISTINCT * FROM decoded) d
  LEFT JOIN (SELECT DISTINCT file, pos, row_idx, "before" FROM scoped WHERE op = 'u') s
    ON d.type = 1 AND s.file = d.file AND s.pos = d.pos AND s.row_idx = d.row_idx),
changes AS (
  SELECT source, id, type, parameter, operator, value, commit_ms, file, pos, row_idx, sub FROM with_before
  UNION ALL
  SELECT b_source, b_id, 2, NULL, NULL, NULL, commit_ms, file, pos, row_idx, 0 FROM with_before
  WHERE b_id IS NOT NULL AND NOT (b_source IS NOT DISTINCT FROM source AND b_id = id)),
versions AS (
  SELECT *, lead(commit_ms) OVER (PARTITION BY source, id ORDER BY commit_ms, file, pos, row_idx, sub) AS valid_to
  FROM changes)
SELECT source, id, parameter, operator, value, commit_ms AS since_ms
FROM versions WHERE type IN (0, 1) AND valid_to IS NULL"""

RULE_CHANGE_AUDIT_SQL = f"""WITH {_DECODED},
distinct_changes AS (SELECT DISTINCT * FROM decoded),
w AS (
  SELECT *, lag(type) OVER k AS p_type, lag(parameter) OVER k AS p_parameter,
         lag(operator) OVER k AS p_operator, lag(value) OVER k AS p_value
  FROM distinct_changes WINDOW k AS (PARTITION BY source, id ORDER BY commit_ms, file, pos, row_idx))
SELECT file, pos, row_idx, source, id, type, commit_ms,
       coalesce(p_type IN (0, 1), false) AS existed,
       CASE WHEN p_type IN (0, 1) THEN p_parameter END AS old_parameter,
       CASE WHEN p_type IN (0, 1) THEN p_operator END AS old_operator,
       CASE WHEN p_type IN (0, 1) THEN p_value END AS old_value,
       CASE WHEN type IN (0, 1) THEN parameter END AS new_parameter,
       CASE WHEN type IN (0, 1) THEN operator END AS new_operator,
       CASE WHEN type IN (0, 1) THEN value END AS new_value
FROM w"""

_MIRROR = """
live AS (SELECT DISTINCT * FROM change_events WHERE op IN ('c', 'r', 'u', 'd') {cond}),
keyed AS (
  SELECT source.db AS db, source."table" AS tbl,
         TRY_CAST(json_extract_string(CASE WHEN op = 'd' THEN "before" ELSE "after" END, '$.id') AS BIGINT) AS id,
         "after" AS image, op AS last_op, source.ts_ms AS commit_ms,
         source.file AS f, source.pos AS p, source."row" AS r, ts_ms, "before"
  FROM live),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY db, tbl, id ORDER BY commit_ms DESC NULLS LAST, f DESC NULLS LAST,
    p DESC NULLS LAST, r DESC NULLS LAST, ts_ms DESC NULLS LAST, last_op DESC, image DESC NULLS LAST, "before" DESC NULLS LAST) AS rn
  FROM keyed WHERE db IS NOT NULL AND tbl IS NOT NULL AND id IS NOT NULL)
"""

MIRROR_TABLES_SQL = f"""WITH {_MIRROR.format(cond='')}
SELECT db, tbl, id, image, last_op, commit_ms FROM ranked WHERE rn = 1 AND last_op <> 'd'"""

MIRROR_TABLES_AS_OF_SQL = f"""WITH {_MIRROR.format(cond='AND source.ts_ms <= 1772668800000')}
SELECT db, tbl, id, image, last_op, commit_ms FROM ranked WHERE rn = 1 AND last_op <> 'd'"""

CHANGE_FEED_GAPS_SQL = """
WITH live AS (SELECT DISTINCT * FROM change_events WHERE op IN ('c', 'r', 'u', 'd')),
keyed AS (
  SELECT source.server AS server, source.db AS db, source."table" AS tbl,
         TRY_CAST(json_extract_string(CASE WHEN op = 'd' THEN "before" ELSE "after" END, '$.id') AS BIGINT) AS id,
         source.file AS file, source.pos AS pos, source."row" AS row_idx, op, "before", "after", source.ts_ms AS commit_ms, ts_ms
  FROM live),
w AS (
  SELECT *, CASE WHEN lag(op) OVER k <> 'd' THEN lag("after") OVER k END AS known
  FROM keyed WHERE db IS NOT NULL AND tbl IS NOT NULL AND id IS NOT NULL
  WINDOW k AS (PARTITION BY db, tbl, id ORDER BY commit_ms NULLS FIRST, file NULLS FIRST, pos NULLS FIRST, row_idx NULLS FIRST,
               ts_ms NULLS FIRST, op, "after" NULLS FIRST, "before" NULLS FIRST)),
r AS (
  SELECT *, CASE WHEN op IN ('u', 'd') AND known IS NULL THEN 'unknown_row' WHEN op = 'c' AND known IS NOT NULL THEN 'row_exists'
                 WHEN op IN ('u', 'd') AND "before" <> known THEN 'image_differs' END AS reason
  FROM w)
SELECT server, db, tbl, id, file, pos, row_idx, op, reason FROM r WHERE reason IS NOT NULL"""

CHANGE_COUNTS_BY_TABLE_SQL = """
SELECT source.server AS server, source.db AS db, source."table" AS tbl, op,
       count(*) AS n_rows,
       count(DISTINCT (ts_ms, source, "before", "after")) AS n_changes,
       min(source.ts_ms) AS first_commit_ms, max(source.ts_ms) AS last_commit_ms
FROM change_events WHERE op IS NOT NULL
GROUP BY ALL"""

CHANGE_RESUME_POSITION_SQL = """
WITH logged AS (SELECT DISTINCT * FROM change_events WHERE op IN ('c', 'u', 'd')),
last AS (
  SELECT source.server AS server, max((source.file, source.pos, source."row")) AS pos_key, count(*) AS changes
  FROM logged GROUP BY 1)
SELECT server, pos_key[1] AS file, pos_key[2] AS pos, pos_key[3] AS row_idx, changes FROM last"""

CHANGE_CAPTURE_LAG_SQL = """
SELECT source.server AS server, source.db AS db, source."table" AS tbl, count(*) AS changes,
       min(ts_ms - source.ts_ms) AS min_lag_ms, avg(ts_ms - source.ts_ms) AS mean_lag_ms,
       max(ts_ms - source.ts_ms) AS max_lag_ms
FROM change_events WHERE op IN ('c', 'u', 'd') GROUP BY ALL"""

CHANGE_REPLAY_FROM_POSITION_SQL = """
SELECT DISTINCT source.file AS file, source.pos AS pos, source."row" AS row_idx, source.db AS db,
       source."table" AS tbl, op, source.ts_ms AS commit_ms, "before", "after"
FROM change_events
WHERE source.server = 'shard-00' AND op IN ('c', 'u', 'd')
  AND (source.file > 'binlog.000101' OR (source.file = 'binlog.000101' AND source.pos >= 50000))"""

CHANGE_FEED_CAPTURE_SQL = """
SELECT DISTINCT source.server AS server, source.db AS db, source."table" AS tbl, op, source.file AS file,
       source.pos AS pos, source."row" AS row_idx, source.ts_ms AS commit_ms, ts_ms AS capture_ms,
       source.snapshot = 'true' AS snapshot, "before", "after"
FROM change_events WHERE op IS NOT NULL"""

RENDER_CHANGE_EVENTS_SQL = """
SELECT source.file AS file, source.pos AS pos, source."row" AS row_idx,
       '{"op":' || to_json(op) || ',"server":' || coalesce(to_json(source.server), 'null')
       || ',"db":' || coalesce(to_json(source.db), 'null') || ',"table":' || coalesce(to_json(source."table"), 'null')
       || ',"file":' || coalesce(to_json(source.file), 'null') || ',"pos":' || coalesce(CAST(source.pos AS VARCHAR), 'null')
       || ',"row":' || coalesce(CAST(source."row" AS VARCHAR), 'null')
       || ',"commit_ms":' || coalesce(CAST(source.ts_ms AS VARCHAR), 'null')
       || ',"before":' || coalesce("before", 'null') || ',"after":' || coalesce("after", 'null') || '}' AS text
FROM change_events WHERE op IS NOT NULL"""

# ---------------------------------------------------------------- topics

TOPIC_VALUE_DECODE_SQL = """
SELECT "partition", "offset", "timestamp", decode(key) AS key_text, decode(value) AS value_text
FROM data_messages"""

MESSAGE_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       decode(key) AS key_text, decode(value) AS value_text, "timestamp"
FROM data_messages"""

PARTITION_OFFSET_RANGES_SQL = """
WITH m AS (SELECT topic, "partition", "offset" FROM data_messages
           UNION ALL SELECT topic, "partition", "offset" FROM triple_messages)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       max("offset") + 1 AS next_offset, count(*) - count(DISTINCT "offset") AS copies
FROM m GROUP BY topic, "partition" """

MESSAGE_COUNT_BY_KEY_SQL = """
WITH one AS (SELECT DISTINCT topic, "partition", "offset", decode(key) AS key_text FROM data_messages),
c AS (SELECT key_text, count(*) AS messages FROM one GROUP BY key_text)
SELECT key_text, messages, messages / (SELECT sum(messages) FROM c) AS share FROM c"""


LATE_RECORDS_SQL = """
WITH one AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
             FROM data_messages),
seen AS (
  SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_us
  FROM one)
SELECT topic, "partition", "offset", "timestamp", make_timestamptz(seen_us) AS max_seen,
       CAST(floor((seen_us - epoch_us("timestamp")) / 1000) AS BIGINT) AS late_ms
FROM seen WHERE seen_us - epoch_us("timestamp") > 60000000"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
            out[name[:-4].lower()] = value
    return out
