"""Equivalent SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the input tables registered as views under
their own names.  Tests run them in DuckDB and compare with the Spark jobs.  The
shared fragments spell out the parsing, validity, dedup and merge rules once.
"""

# Parsed staged times: ISO with offset; zoneless ISO and day-first text as
# Moscow wall time (UTC+3); 9- or 10-digit epoch seconds; cut to whole seconds.
_PARSE = """
CASE
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
    THEN date_trunc('second', try_cast({c} AS TIMESTAMPTZ))
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?')
    THEN timezone('UTC', date_trunc('second', try_cast({c} AS TIMESTAMP)) - INTERVAL 3 HOUR)
  WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    THEN timezone('UTC', try_strptime({c}, '%d-%m-%Y %H:%M:%S') - INTERVAL 3 HOUR)
  WHEN regexp_full_match({c}, '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    THEN timezone('UTC', try_strptime({c}, '%d.%m.%Y %H:%M:%S') - INTERVAL 3 HOUR)
  WHEN regexp_full_match({c}, '\\d{{9,10}}') THEN to_timestamp(CAST({c} AS BIGINT))
END"""

TYPED_RECORDS = f"""
WITH parsed AS (
  SELECT *, {_PARSE.format(c='startSession')} AS s_ts, {_PARSE.format(c='endSession')} AS e_ts
  FROM flow_staging
)
SELECT idSession, idPSX, idSubscriber, s_ts AS startSession, e_ts AS endSession, duration,
       CASE WHEN idPSX IN (0, 1, 2) THEN sign(upTx) * (abs(upTx) // 8) ELSE upTx END AS upTx,
       CASE WHEN idPSX IN (0, 1, 2) THEN sign(downTx) * (abs(downTx) // 8) ELSE downTx END AS downTx,
       sourceFile, created_at
FROM parsed
WHERE s_ts IS NOT NULL AND (endSession IS NULL OR endSession = '' OR e_ts IS NOT NULL)
"""

LATEST_RECORDS = f"""
WITH typed AS ({TYPED_RECORDS}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY idPSX, sourceFile, idSubscriber, idSession, startSession
    ORDER BY created_at DESC, upTx DESC, downTx DESC, duration DESC, endSession DESC NULLS LAST) AS rn
  FROM typed
)
SELECT idSession, idPSX, idSubscriber, startSession, endSession, duration, upTx, downTx, sourceFile, created_at
FROM ranked WHERE rn = 1
"""

# Every session of the staged records and the stored states, merged.
SESSION_FINALIZE = f"""
WITH latest AS ({LATEST_RECORDS}),
parts AS (
  SELECT idPSX, idSession, idSubscriber, startSession,
         CASE WHEN endSession IS NOT NULL THEN
           {{'created_at': created_at, 'sourceFile': sourceFile, 'startSession': startSession, 'endSession': endSession}}
         END AS e,
         CAST(duration AS BIGINT) AS duration, upTx, downTx
  FROM latest
  UNION ALL
  SELECT idPSX, idSession, idSubscriber, startSession,
         CASE WHEN endSession IS NOT NULL THEN
           {{'created_at': endSession.created_at, 'sourceFile': endSession.sourceFile,
            'startSession': endSession.startSession, 'endSession': endSession.endSession}}
         END, duration, upTx, downTx
  FROM session_states
)
SELECT idPSX, idSession, idSubscriber, min(startSession) AS startSession,
       max(e).endSession AS endSession,
       CAST(sum(duration) AS BIGINT) AS duration, CAST(sum(upTx) AS BIGINT) AS upTx,
       CAST(sum(downTx) AS BIGINT) AS downTx
FROM parts GROUP BY idPSX, idSession, idSubscriber
"""


def _latest(table: str, key: str, key_expr: str, cols: list[str], others: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["created_at", *others])
    return f"""
SELECT {key_expr} AS {key}, {", ".join(cols)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key_expr} ORDER BY {order}) AS rn
  FROM (SELECT * REPLACE ({key_expr} AS {key}) FROM {table})
) WHERE rn = 1"""


_CLIENT_OTHERS = ["contract", "documents", "email", "idPlan"]

# One row per key of each dimension: latest export, ties to greater values in column order.
SUBSCRIBER_LOOKUP = _latest("subscriber_lines", "idOnPSX", "idOnPSX",
                            ["lower(trim(idClient)) AS idClient", "status"],
                            ["lower(trim(idClient))", "status"])
CLIENT_LOOKUP = _latest("client_accounts", "userId", "lower(trim(userId))",
                        ["contract", "email", "idPlan"], _CLIENT_OTHERS)
PERSON_LOOKUP = _latest("person_clients", "userId", "lower(trim(userId))", ["name", "phones"],
                        _CLIENT_OTHERS + ["name", "address", "passport", "phones"])
COMPANY_LOOKUP = _latest("company_clients", "userId", "lower(trim(userId))", ["name", "phones"],
                         _CLIENT_OTHERS + ["name", "address", "phones", "contact"])
PLAN_LOOKUP = f"""
SELECT id, coalesce(name, '') AS name, coalesce(description, '') AS description,
       coalesce(enabled, false) AS enabled, coalesce(attrs, '') AS attrs
FROM ({_latest("tariff_plans", "id", "id", ["name", "description", "enabled", "attrs"],
               ["name", "description", "createdAt", "updatedAt", "closedAt", "enabled", "attrs"])})
"""

# Phone text to array: double-quoted JSON arrays only, null elements as 'null'.
_PHONES = """
CASE WHEN json_valid({t}) AND json_type({t}) = 'ARRAY' AND NOT contains({t}, '''')
     THEN list_transform(CAST(json_extract({t}, '$[*]') AS VARCHAR[]),
                         lambda x: trim(coalesce(x, 'null'), '"'))
     ELSE CAST([] AS VARCHAR[]) END"""

# The enriched session mart.
SESSION_MART = f"""
WITH s AS ({SESSION_FINALIZE}),
sub AS ({SUBSCRIBER_LOOKUP}), cl AS ({CLIENT_LOOKUP}), pe AS ({PERSON_LOOKUP}),
co AS ({COMPANY_LOOKUP}), pl AS ({PLAN_LOOKUP}),
j AS (
  SELECT s.*, coalesce(sub.idClient, '00000000-0000-0000-0000-000000000000') AS idClient,
         coalesce(cl.contract, '') AS contract, coalesce(cl.email, '') AS email,
         coalesce(cl.idPlan, 0) AS idPlan,
         coalesce(pe.name, '') AS pn, coalesce(pe.phones, '') AS pp,
         coalesce(co.name, '') AS cn, coalesce(co.phones, '') AS cp
  FROM s
  LEFT JOIN sub ON s.idSubscriber = sub.idOnPSX
  LEFT JOIN cl ON sub.idClient = cl.userId AND cl.userId <> '00000000-0000-0000-0000-000000000000'
  LEFT JOIN pe ON sub.idClient = pe.userId AND pe.userId <> '00000000-0000-0000-0000-000000000000'
  LEFT JOIN co ON sub.idClient = co.userId AND co.userId <> '00000000-0000-0000-0000-000000000000'
)
SELECT idPSX, idSession, idSubscriber, startSession, endSession, duration, upTx, downTx,
       idClient, contract, email,
       CASE WHEN pn <> '' THEN 'Physical' WHEN cn <> '' THEN 'Company' END AS clientType,
       coalesce(nullif(cn, ''), nullif(pn, '')) AS name,
       {_PHONES.format(t="coalesce(nullif(pp, ''), nullif(cp, ''), '')")} AS phones,
       j.idPlan, coalesce(pl.name, '') AS planName, coalesce(pl.description, '') AS planDescription
FROM j LEFT JOIN pl ON j.idPlan = pl.id
"""

RECENT_CLOSED_SESSIONS = f"""
SELECT * FROM ({SESSION_MART}) WHERE endSession IS NOT NULL
ORDER BY startSession DESC, idPSX, idSession, idSubscriber LIMIT 1000
"""


def _day(ts: str) -> str:
    """Moscow (UTC+3) calendar day key of an instant."""
    return f"CAST(strftime(CAST({ts} AS TIMESTAMP) + INTERVAL 3 HOUR, '%Y%m%d') AS INTEGER)"


_END_STRUCT = ("CASE WHEN endSession IS NOT NULL THEN {'created_at': created_at, 'sourceFile': sourceFile, "
               "'startSession': startSession, 'endSession': endSession} END")

SESSION_START = f"""
SELECT idPSX, idSession, idSubscriber, min(startSession) AS startSession
FROM ({LATEST_RECORDS}) GROUP BY ALL
"""

SESSION_END = f"""
SELECT idPSX, idSession, idSubscriber, max({_END_STRUCT}).endSession AS endSession
FROM ({LATEST_RECORDS}) GROUP BY ALL
"""

SESSION_TOTALS = f"""
SELECT idPSX, idSession, idSubscriber, CAST(sum(duration) AS BIGINT) AS duration,
       CAST(sum(upTx) AS BIGINT) AS upTx, CAST(sum(downTx) AS BIGINT) AS downTx
FROM ({LATEST_RECORDS}) GROUP BY ALL
"""

SESSION_PARTIALS = f"""
SELECT {_day('created_at')} AS ingest_day, idPSX, idSession, idSubscriber,
       min(startSession) AS startSession, max({_END_STRUCT}) AS endSession,
       CAST(sum(duration) AS BIGINT) AS duration, CAST(sum(upTx) AS BIGINT) AS upTx,
       CAST(sum(downTx) AS BIGINT) AS downTx
FROM ({LATEST_RECORDS}) GROUP BY ALL
"""

CLOSED_SESSIONS = f"SELECT * FROM ({SESSION_FINALIZE}) WHERE endSession IS NOT NULL"

STATE_COMPACTION = f"""
SELECT {_day('created_at')} AS ingest_day, idPSX, idSession, idSubscriber,
       min(startSession) AS startSession, max(endSession) AS endSession,
       CAST(sum(duration) AS BIGINT) AS duration, CAST(sum(upTx) AS BIGINT) AS upTx,
       CAST(sum(downTx) AS BIGINT) AS downTx, max(created_at) AS created_at
FROM session_states GROUP BY ALL
"""

UNIT_NORMALIZATION = """
SELECT idSession, idPSX, idSubscriber, startSession, endSession, duration,
       CASE WHEN idPSX IN (0, 1, 2) THEN sign(upTx) * (abs(upTx) // 8) ELSE upTx END AS upTx,
       CASE WHEN idPSX IN (0, 1, 2) THEN sign(downTx) * (abs(downTx) // 8) ELSE downTx END AS downTx,
       sourceFile, created_at
FROM flow_staging
"""

PARSE_BEST_EFFORT = f"""
SELECT text, {_PARSE.format(c='text')} AS parsed FROM (
  SELECT startSession AS text FROM flow_staging UNION SELECT endSession FROM flow_staging
) WHERE text IS NOT NULL AND text <> ''
"""

DAY_KEY = f"SELECT DISTINCT created_at, {_day('created_at')} AS day_key FROM flow_staging"

TIME_REBASE = f"""
SELECT idSession, idPSX, idSubscriber, startSession + INTERVAL 20 DAY AS startSession,
       endSession + INTERVAL 20 DAY AS endSession, duration, upTx, downTx, sourceFile, created_at
FROM ({TYPED_RECORDS})
"""

_SESSION_CLIENT = f"""
SELECT s.idPSX, s.idSession, s.idSubscriber,
       coalesce(sub.idClient, '00000000-0000-0000-0000-000000000000') AS idClient
FROM ({SESSION_FINALIZE}) s LEFT JOIN ({SUBSCRIBER_LOOKUP}) sub ON s.idSubscriber = sub.idOnPSX
"""

LOOKUP_SUBSCRIBER = _SESSION_CLIENT

LOOKUP_CLIENT = f"""
SELECT s.*, coalesce(cl.contract, '') AS contract, coalesce(cl.email, '') AS email,
       coalesce(cl.idPlan, 0) AS idPlan
FROM ({_SESSION_CLIENT}) s
LEFT JOIN ({CLIENT_LOOKUP}) cl ON s.idClient = cl.userId AND cl.userId <> '00000000-0000-0000-0000-000000000000'
"""

LOOKUP_PHYSICAL = f"""
SELECT s.idPSX, s.idSession, s.idSubscriber, coalesce(p.name, '') AS person_name,
       coalesce(p.phones, '') AS person_phones
FROM ({_SESSION_CLIENT}) s
LEFT JOIN ({PERSON_LOOKUP}) p ON s.idClient = p.userId AND p.userId <> '00000000-0000-0000-0000-000000000000'
"""

LOOKUP_COMPANY = f"""
SELECT s.idPSX, s.idSession, s.idSubscriber, coalesce(c.name, '') AS company_name,
       coalesce(c.phones, '') AS company_phones
FROM ({_SESSION_CLIENT}) s
LEFT JOIN ({COMPANY_LOOKUP}) c ON s.idClient = c.userId AND c.userId <> '00000000-0000-0000-0000-000000000000'
"""

LOOKUP_PLAN = f"""
SELECT s.idPSX, s.idSession, s.idSubscriber, s.idPlan, coalesce(pl.name, '') AS planName,
       coalesce(pl.description, '') AS planDescription
FROM ({LOOKUP_CLIENT}) s LEFT JOIN ({PLAN_LOOKUP}) pl ON s.idPlan = pl.id
"""

CLIENT_TYPE = f"""
SELECT p.idPSX, p.idSession, p.idSubscriber,
       CASE WHEN person_name <> '' THEN 'Physical' WHEN company_name <> '' THEN 'Company' END AS clientType
FROM ({LOOKUP_PHYSICAL}) p JOIN ({LOOKUP_COMPANY}) c USING (idPSX, idSession, idSubscriber)
"""

CLIENT_NAME = f"""
SELECT p.idPSX, p.idSession, p.idSubscriber,
       coalesce(nullif(company_name, ''), nullif(person_name, '')) AS name
FROM ({LOOKUP_PHYSICAL}) p JOIN ({LOOKUP_COMPANY}) c USING (idPSX, idSession, idSubscriber)
"""

FIRST_NON_BLANK = f"""
SELECT coalesce(p.userId, c.userId) AS userId,
       coalesce(nullif(p.phones, ''), nullif(c.phones, ''), '') AS phones_text
FROM ({PERSON_LOOKUP}) p FULL JOIN ({COMPANY_LOOKUP}) c ON p.userId = c.userId
"""

PHONES_EXTRACT = f"SELECT userId, {_PHONES.format(t='phones_text')} AS phones FROM ({FIRST_NON_BLANK})"

ARRAY_TRIM_QUOTES = f"""
SELECT phones_text, {_PHONES.format(t='phones_text')} AS phones FROM (
  SELECT phones AS phones_text FROM person_clients UNION SELECT phones FROM company_clients)
"""

AS_DELIVERED_SESSION_MART = SESSION_MART.replace(LATEST_RECORDS, TYPED_RECORDS)

DAILY_SWITCH_TRAFFIC = f"""
SELECT {_day('startSession')} AS day, idPSX, count(*) AS sessions, count(endSession) AS closed,
       CAST(sum(duration) AS BIGINT) AS duration, CAST(sum(upTx) AS BIGINT) AS upTx,
       CAST(sum(downTx) AS BIGINT) AS downTx
FROM ({SESSION_FINALIZE}) GROUP BY ALL
"""

PLAN_TRAFFIC_SUMMARY = f"""
SELECT idPlan, planName, count(*) AS sessions, count(DISTINCT idSubscriber) AS subscribers,
       CAST(sum(upTx) AS BIGINT) AS upTx, CAST(sum(downTx) AS BIGINT) AS downTx
FROM ({SESSION_MART}) GROUP BY ALL
"""

CLIENT_TYPE_TRAFFIC = f"""
SELECT clientType, count(*) AS sessions, CAST(sum(duration) AS BIGINT) AS duration,
       CAST(sum(upTx) AS BIGINT) AS upTx, CAST(sum(downTx) AS BIGINT) AS downTx
FROM ({SESSION_MART}) GROUP BY ALL
"""

TOP_SUBSCRIBERS_BY_TRAFFIC = f"""
SELECT idSubscriber, CAST(sum(upTx + downTx) AS BIGINT) AS total, count(*) AS sessions
FROM ({SESSION_FINALIZE}) GROUP BY ALL ORDER BY total DESC, idSubscriber LIMIT 100
"""

SUBSCRIBER_DAILY_USAGE = f"""
SELECT idSubscriber, {_day('startSession')} AS day, count(*) AS sessions,
       CAST(sum(duration) AS BIGINT) AS duration, CAST(sum(upTx) AS BIGINT) AS upTx,
       CAST(sum(downTx) AS BIGINT) AS downTx
FROM ({SESSION_FINALIZE}) GROUP BY ALL
"""

UNKNOWN_SUBSCRIBER_SESSIONS = f"""
SELECT * FROM ({SESSION_FINALIZE}) s
WHERE NOT EXISTS (SELECT 1 FROM subscriber_lines l WHERE l.idOnPSX = s.idSubscriber)
"""

_AS_DELIVERED_FINALIZE = SESSION_FINALIZE.replace(LATEST_RECORDS, TYPED_RECORDS)

MODE_DIFFERENCE_AUDIT = f"""
SELECT d.idPSX, d.idSession, d.idSubscriber, d.duration, d.upTx, d.downTx, d.endSession,
       a.duration AS all_duration, a.upTx AS all_upTx, a.downTx AS all_downTx, a.endSession AS all_endSession
FROM ({SESSION_FINALIZE}) d JOIN ({_AS_DELIVERED_FINALIZE}) a USING (idPSX, idSession, idSubscriber)
WHERE d.duration IS DISTINCT FROM a.duration OR d.upTx IS DISTINCT FROM a.upTx
   OR d.downTx IS DISTINCT FROM a.downTx OR d.endSession IS DISTINCT FROM a.endSession
"""

LAYER_RECONCILIATION = f"""
WITH flagged AS (
  SELECT idPSX, {_PARSE.format(c='startSession')} AS s, endSession AS e_text,
         {_PARSE.format(c='endSession')} AS e
  FROM flow_staging
),
staged AS (
  SELECT idPSX, count(*) AS staged,
         count(*) FILTER (WHERE s IS NOT NULL AND (e_text IS NULL OR e_text = '' OR e IS NOT NULL)) AS valid
  FROM flagged GROUP BY idPSX
),
per_session AS (
  SELECT idPSX, idSession, idSubscriber, count(*) AS n, bool_or(endSession IS NOT NULL) AS closed
  FROM ({LATEST_RECORDS}) GROUP BY ALL
),
layered AS (
  SELECT idPSX, CAST(sum(n) AS BIGINT) AS records, count(*) AS sessions, count(*) FILTER (WHERE closed) AS closed
  FROM per_session GROUP BY idPSX
)
SELECT idPSX, staged, valid, coalesce(records, 0) AS records, coalesce(sessions, 0) AS sessions,
       coalesce(closed, 0) AS closed
FROM staged LEFT JOIN layered USING (idPSX)
"""

REDELIVERY_AUDIT = f"""
WITH keyed AS (
  SELECT idPSX, sourceFile, idSubscriber, idSession, {_PARSE.format(c='startSession')} AS s,
         duration, upTx, downTx, endSession
  FROM flow_staging
),
per_key AS (
  SELECT sourceFile, count(*) AS n,
         count(DISTINCT (duration, upTx, downTx, coalesce(endSession, chr(0)))) > 1 AS corrected
  FROM keyed WHERE s IS NOT NULL
  GROUP BY idPSX, sourceFile, idSubscriber, idSession, s
)
SELECT sourceFile, count(*) AS repeated_keys, CAST(sum(n - 1) AS BIGINT) AS extra_rows,
       count(*) FILTER (WHERE corrected) AS corrected_keys
FROM per_key WHERE n >= 2 GROUP BY sourceFile
"""

INGEST_TIMESTAMP = """
SELECT * REPLACE (coalesce(created_at, TIMESTAMPTZ '2025-05-20 00:00:00+00') AS created_at) FROM flow_staging
"""

# Log data lines with fields bound to their file's header names.
_LOG_FIELDS = """
WITH l AS (
  SELECT file_path, line_no, line, regexp_replace(line, '\\r$', '') AS text,
         regexp_extract(file_path, '\\.([^./]+)$', 1) AS ext
  FROM switch_log_lines
),
f AS (
  SELECT file_path, line_no, line,
         CASE ext WHEN 'txt' THEN string_split(text, '|') WHEN 'csv' THEN string_split(text, ',') END AS fields
  FROM l
),
h AS (SELECT file_path, fields AS header FROM f WHERE line_no = 0),
d AS (
  SELECT f.file_path, f.line_no, f.line, len(f.fields) AS n_fields,
         f.fields[list_position(h.header, 'IdSession')] AS IdSession,
         f.fields[list_position(h.header, 'IdPSX')] AS IdPSX,
         f.fields[list_position(h.header, 'IdSubscriber')] AS IdSubscriber,
         f.fields[list_position(h.header, 'StartSession')] AS StartSession,
         f.fields[list_position(h.header, 'EndSession')] AS EndSession,
         f.fields[list_position(h.header, 'Duartion')] AS Duartion,
         f.fields[list_position(h.header, 'UpTx')] AS UpTx,
         f.fields[list_position(h.header, 'DownTx')] AS DownTx
  FROM f LEFT JOIN h USING (file_path) WHERE f.line_no > 0
)"""


def _wall(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({c}, '%d-%m-%Y %H:%M:%S') END")


def _counter_ok(c: str, typ: str) -> str:
    return f"(try_cast(trim({c}) AS {typ}) IS NOT NULL AND regexp_full_match(trim({c}), '[+-]?\\d+'))"


_LINE_VALID = (
    "coalesce(n_fields = 8 AND " + _wall("StartSession") + " IS NOT NULL AND "
    "(coalesce(EndSession, '') = '' OR " + _wall("EndSession") + " IS NOT NULL) AND "
    + " AND ".join(_counter_ok(c, t) for c, t in (
        ("IdSession", "BIGINT"), ("IdPSX", "INTEGER"), ("IdSubscriber", "INTEGER"),
        ("Duartion", "INTEGER"), ("UpTx", "BIGINT"), ("DownTx", "BIGINT")))
    + ", false)"
)

RECORD_VALIDATION = f"{_LOG_FIELDS} SELECT file_path, line_no, {_LINE_VALID} AS valid FROM d"

SOURCE_LINEAGE = """
SELECT file_path, line_no, regexp_extract(file_path, '([^/]*)$', 1) AS sourceFile
FROM switch_log_lines WHERE line_no > 0
"""

PARSE_DAY_FIRST = f"""{_LOG_FIELDS}
SELECT file_path, line_no, {_wall('StartSession')} AS start_local, {_wall('EndSession')} AS end_local
FROM d WHERE n_fields >= 5
"""

LOCALIZE_TIME = f"""{_LOG_FIELDS}
SELECT file_path, line_no,
       timezone('UTC', {_wall('StartSession')} - INTERVAL 3 HOUR) AS startSession,
       timezone('UTC', {_wall('EndSession')} - INTERVAL 3 HOUR) AS endSession
FROM d WHERE n_fields >= 5
"""

CONVERT_FEED_ZONE = f"""{_LOG_FIELDS}
SELECT file_path, line_no,
       {_wall('StartSession')} - CASE WHEN file_path LIKE '%.txt' THEN INTERVAL 2 HOUR ELSE INTERVAL 3 HOUR END AS start_msk,
       {_wall('EndSession')} - CASE WHEN file_path LIKE '%.txt' THEN INTERVAL 2 HOUR ELSE INTERVAL 3 HOUR END AS end_msk
FROM d WHERE n_fields >= 5
"""

_SLOT = """timezone('UTC', try_strptime(nullif(regexp_extract(regexp_extract({p}, '([^/]*)$', 1),
  '^psx_.{{4}}_(\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}})\\.[^./]+$', 1), ''), '%Y-%m-%d %H:%M:%S')
  - INTERVAL 3 HOUR)"""

SLOT_FROM_FILENAME = f"SELECT DISTINCT file_path, {_SLOT.format(p='file_path')} AS slot FROM switch_log_lines"

_FEED_FILES = f"""
SELECT DISTINCT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS directory,
       regexp_extract(file_path, 'psx_([0-9]+\\.[0-9]+)_', 1) AS feed, {_SLOT.format(p='file_path')} AS slot
FROM switch_log_lines
WHERE regexp_full_match(regexp_extract(file_path, '([^/]*)$', 1),
  'psx_(66\\.1|66\\.2|66\\.3)_\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.txt|psx_(62\\.0|69\\.0|65\\.0)_\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.csv')
"""

SLOT_ALIGNMENT = f"""
SELECT directory, slot, CAST(count(DISTINCT feed) AS INTEGER) AS n_feeds, count(DISTINCT feed) = 6 AS complete
FROM ({_FEED_FILES}) WHERE slot IS NOT NULL GROUP BY directory, slot
"""

SLOT_CUTOFF = f"""
SELECT file_path, line_no, line FROM switch_log_lines
WHERE {_SLOT.format(p='file_path')} >= TIMESTAMPTZ '2025-05-11 21:20:00+00'
"""

_WIRE_TIME = "'\"' || strftime(CAST({c} AS TIMESTAMP) + INTERVAL 3 HOUR, '%Y-%m-%dT%H:%M:%S') || '+03:00\"'"

_RECORD_JSON = (
    "'{\"IdSession\":' || idSession || ',\"IdPSX\":' || idPSX || ',\"IdSubscriber\":' || idSubscriber"
    " || ',\"StartSession\":' || " + _WIRE_TIME.format(c="startSession")
    + " || ',\"EndSession\":' || coalesce(" + _WIRE_TIME.format(c="endSession") + ", 'null')"
    " || ',\"Duration\":' || duration || ',\"UpTx\":' || upTx || ',\"DownTx\":' || downTx"
    " || ',\"SourceFile\":' || to_json(sourceFile) || '}'"
)

RECORD_TO_JSON = f"SELECT {_RECORD_JSON} AS value FROM ({TYPED_RECORDS})"

MESSAGE_PUBLISH = f"""
WITH parsed AS (
  SELECT *, {_PARSE.format(c='startSession')} AS s_ts, {_PARSE.format(c='endSession')} AS e_ts FROM flow_staging
)
SELECT '/srv/psx/c000/' || sourceFile AS df_file,
       {_RECORD_JSON.replace('startSession', 's_ts').replace('endSession', 'e_ts')} AS value
FROM parsed WHERE s_ts IS NOT NULL AND (endSession IS NULL OR endSession = '' OR e_ts IS NOT NULL)
"""

_ISO = "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})?'"


def _json_int(field: str, typ: str) -> str:
    return (f"(json_type(value, '$.{field}') IN ('UBIGINT', 'BIGINT') "
            f"AND try_cast(json_extract_string(value, '$.{field}') AS {typ}) IS NOT NULL)")


def _json_time(field: str) -> str:
    return (f"(json_type(value, '$.{field}') = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string(value, '$.{field}'), {_ISO}) "
            f"AND try_cast(json_extract_string(value, '$.{field}') AS TIMESTAMPTZ) IS NOT NULL)")


_MESSAGE_VALID = (
    "CASE WHEN NOT json_valid(value) THEN false WHEN json_type(value) <> 'OBJECT' THEN false ELSE coalesce("
    + " AND ".join(_json_int(f, t) for f, t in (
        ("IdSession", "BIGINT"), ("IdPSX", "INTEGER"), ("IdSubscriber", "INTEGER"),
        ("Duration", "INTEGER"), ("UpTx", "BIGINT"), ("DownTx", "BIGINT")))
    + " AND " + _json_time("StartSession")
    + " AND (coalesce(json_type(value, '$.EndSession'), 'NULL') = 'NULL' OR " + _json_time("EndSession") + ")"
    + " AND json_type(value, '$.SourceFile') = 'VARCHAR', false) END"
)

_DISTINCT_MESSAGES = "SELECT DISTINCT ON (topic_partition, msg_offset) * FROM flow_messages"

QUARANTINE_REPORT = f"""
WITH stg AS (
  SELECT {_PARSE.format(c='startSession')} AS s, endSession AS e_text, {_PARSE.format(c='endSession')} AS e
  FROM flow_staging
),
msg AS (SELECT {_MESSAGE_VALID} AS valid FROM ({_DISTINCT_MESSAGES})),
log AS ({RECORD_VALIDATION})
SELECT 'staging' AS source, count(*) AS rows,
       count(*) FILTER (WHERE NOT (s IS NOT NULL AND (e_text IS NULL OR e_text = '' OR e IS NOT NULL))) AS rejected
FROM stg
UNION ALL SELECT 'message', count(*), count(*) FILTER (WHERE NOT valid) FROM msg
UNION ALL SELECT 'log', count(*), count(*) FILTER (WHERE NOT valid) FROM log
"""

# Valid messages decoded into staging fields (the ingestion time is not stated).
MESSAGE_INGEST_FIELDS = f"""
SELECT CAST(json_extract_string(value, '$.IdSession') AS BIGINT) AS idSession,
       CAST(json_extract_string(value, '$.IdPSX') AS INTEGER) AS idPSX,
       CAST(json_extract_string(value, '$.IdSubscriber') AS INTEGER) AS idSubscriber,
       json_extract_string(value, '$.StartSession') AS startSession,
       json_extract_string(value, '$.EndSession') AS endSession,
       CAST(json_extract_string(value, '$.Duration') AS INTEGER) AS duration,
       CAST(json_extract_string(value, '$.UpTx') AS BIGINT) AS upTx,
       CAST(json_extract_string(value, '$.DownTx') AS BIGINT) AS downTx,
       json_extract_string(value, '$.SourceFile') AS sourceFile
FROM ({_DISTINCT_MESSAGES}) WHERE {_MESSAGE_VALID}
"""

HOURLY_SWITCH_LOAD = f"""
SELECT CAST(strftime(CAST(startSession AS TIMESTAMP) + INTERVAL 3 HOUR, '%Y%m%d%H') AS BIGINT) AS hour, idPSX,
       count(*) AS sessions, count(endSession) AS closed, CAST(sum(duration) AS BIGINT) AS duration,
       CAST(sum(upTx) AS BIGINT) AS upTx, CAST(sum(downTx) AS BIGINT) AS downTx
FROM ({SESSION_FINALIZE}) GROUP BY ALL
"""

CLIENT_DAILY_TRAFFIC = f"""
SELECT idClient, {_day('startSession')} AS day, count(DISTINCT idSubscriber) AS lines, count(*) AS sessions,
       CAST(sum(upTx) AS BIGINT) AS upTx, CAST(sum(downTx) AS BIGINT) AS downTx
FROM ({SESSION_MART}) GROUP BY ALL
"""

# Sinks and streams, stated over the input tables.
STAGING_APPEND = f"SELECT *, {_day('created_at')} AS ingest_day FROM flow_staging"

CLUSTERED_WRITE = f"SELECT *, {_day('startSession')} AS start_day FROM ({TYPED_RECORDS})"

RETENTION_EXPIRE = """
SELECT * FROM flow_staging WHERE created_at + INTERVAL 3 DAY > TIMESTAMPTZ '2025-05-15 21:00:00+00'
"""

SUBSCRIBER_BUCKETING = "SELECT * FROM session_states"

STREAM_NORMALIZE = TYPED_RECORDS

STREAM_SESSIONS = f"""
SELECT idPSX, idSession, idSubscriber, min(startSession) AS startSession,
       max({_END_STRUCT}).endSession AS endSession,
       CAST(sum(duration) AS BIGINT) AS duration, CAST(sum(upTx) AS BIGINT) AS upTx,
       CAST(sum(downTx) AS BIGINT) AS downTx
FROM ({LATEST_RECORDS}) GROUP BY ALL
"""

LATE_RECORD_MERGE = SESSION_FINALIZE

LOOKUP_REFRESH = SESSION_MART

_UUID_DIMENSION = "SELECT lower(trim(userId)) AS userId, * EXCLUDE (userId, created_at), created_at FROM {t}"

LOAD_CLIENT = _UUID_DIMENSION.format(t="client_accounts")
LOAD_PHYSICAL = _UUID_DIMENSION.format(t="person_clients")
LOAD_COMPANY = _UUID_DIMENSION.format(t="company_clients")
LOAD_SUBSCRIBER = "SELECT lower(trim(idClient)) AS idClient, idOnPSX, status, created_at FROM subscriber_lines"
LOAD_PLAN = "SELECT * FROM tariff_plans"

DIMENSION_REFRESH = """
SELECT 'subscriber' AS dimension, count(*) AS rows, count(DISTINCT idOnPSX) AS keys FROM subscriber_lines
UNION ALL SELECT 'client', count(*), count(DISTINCT lower(trim(userId))) FROM client_accounts
UNION ALL SELECT 'physical', count(*), count(DISTINCT lower(trim(userId))) FROM person_clients
UNION ALL SELECT 'company', count(*), count(DISTINCT lower(trim(userId))) FROM company_clients
UNION ALL SELECT 'plan', count(*), count(DISTINCT id) FROM tariff_plans
UNION ALL SELECT 'psxattrs', count(*), count(DISTINCT id) FROM switch_attrs
"""

_RAW_LOG_COLUMNS = ("IdSession", "IdPSX", "IdSubscriber", "StartSession", "EndSession", "Duartion", "UpTx", "DownTx")


def _scan(ext: str, duration: str = "Duartion") -> str:
    cols = ", ".join(f"nullif({c}, '') AS {duration if c == 'Duartion' else c}" for c in _RAW_LOG_COLUMNS)
    return (f"{_LOG_FIELDS} SELECT regexp_extract(file_path, '([^/]*)$', 1) AS sourceFile, {cols} "
            f"FROM d WHERE file_path LIKE '%.{ext}'")


SCAN_PIPE_LOGS = _scan("txt")
SCAN_COMMA_LOGS = _scan("csv")
HEADER_REPAIR = f"{_scan('txt', 'Duration')} UNION ALL SELECT * FROM ({_scan('csv', 'Duration')})"

LOG_DISCOVERY = f"""
SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS file_name, feed,
       CAST(list_position(['66.1', '66.2', '66.3', '62.0', '69.0', '65.0'], feed) - 1 AS INTEGER) AS idPSX, slot
FROM ({_FEED_FILES})
"""

_TYPED_LINES = f"""{_LOG_FIELDS}
SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS sourceFile,
       CAST(trim(IdSession) AS BIGINT) AS idSession, CAST(trim(IdPSX) AS INTEGER) AS idPSX,
       CAST(trim(IdSubscriber) AS INTEGER) AS idSubscriber,
       {_wall('StartSession')} AS start_wall, {_wall('EndSession')} AS end_wall,
       CAST(trim(Duartion) AS INTEGER) AS duration, CAST(trim(UpTx) AS BIGINT) AS upTx,
       CAST(trim(DownTx) AS BIGINT) AS downTx
FROM d WHERE {_LINE_VALID}
"""

FEED_UNION = f"""
SELECT idSession, idPSX, idSubscriber, timezone('UTC', start_wall - INTERVAL 3 HOUR) AS startSession,
       timezone('UTC', end_wall - INTERVAL 3 HOUR) AS endSession, duration, upTx, downTx, sourceFile
FROM ({_TYPED_LINES})
"""

_WALL_JSON = "'\"' || strftime({c}, '%Y-%m-%dT%H:%M:%S') || '+03:00\"'"

LOG_REPLAY_PUBLISH = f"""
SELECT file_path AS df_file,
       '{{"IdSession":' || idSession || ',"IdPSX":' || idPSX || ',"IdSubscriber":' || idSubscriber
       || ',"StartSession":' || {_WALL_JSON.format(c='start_wall')}
       || ',"EndSession":' || coalesce({_WALL_JSON.format(c='end_wall')}, 'null')
       || ',"Duration":' || duration || ',"UpTx":' || upTx || ',"DownTx":' || downTx
       || ',"SourceFile":' || to_json(sourceFile) || '}}' AS value
FROM ({_TYPED_LINES})
WHERE regexp_full_match(sourceFile,
  'psx_(66\\.1|66\\.2|66\\.3)_\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.txt|psx_(62\\.0|69\\.0|65\\.0)_\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.csv')
"""

RESUMABLE_INGEST = LOG_REPLAY_PUBLISH

BACKFILL_REPLAY = f"""
WITH t AS (
  SELECT *, {_SLOT.format(p='sourceFile')} AS slot FROM ({_TYPED_LINES})
)
SELECT idPSX, idSession, idSubscriber,
       timezone('UTC', min(start_wall) - INTERVAL 3 HOUR + INTERVAL 20 DAY) AS startSession,
       timezone('UTC', max(CASE WHEN end_wall IS NOT NULL THEN {{'slot': slot, 'end': end_wall}} END).end
                - INTERVAL 3 HOUR + INTERVAL 20 DAY) AS endSession,
       CAST(sum(duration) AS BIGINT) AS duration,
       CAST(sum(CASE WHEN idPSX IN (0, 1, 2) THEN sign(upTx) * (abs(upTx) // 8) ELSE upTx END) AS BIGINT) AS upTx,
       CAST(sum(CASE WHEN idPSX IN (0, 1, 2) THEN sign(downTx) * (abs(downTx) // 8) ELSE downTx END) AS BIGINT) AS downTx
FROM t GROUP BY ALL
"""

OPEN_SESSION_BACKLOG = f"""
SELECT idPSX, count(*) AS open_sessions, min(startSession) AS oldest_start,
       CAST(sum(duration) AS BIGINT) AS duration, CAST(sum(upTx) AS BIGINT) AS upTx,
       CAST(sum(downTx) AS BIGINT) AS downTx
FROM ({SESSION_FINALIZE}) WHERE endSession IS NULL GROUP BY idPSX
"""

SLOT_TRAFFIC = f"""
WITH r AS (SELECT *, {_SLOT.format(p='sourceFile')} AS slot FROM ({LATEST_RECORDS})),
g AS (
  SELECT slot, idPSX, CAST(sum(upTx) AS BIGINT) AS upTx, CAST(sum(downTx) AS BIGINT) AS downTx,
         count(DISTINCT idSubscriber) AS subscribers, count(DISTINCT (idSession, idSubscriber)) AS sessions,
         max(created_at) AS last_arrival
  FROM r GROUP BY slot, idPSX
)
SELECT *, (SELECT greatest(CAST(floor((epoch(g.slot) - epoch(max(p.slot))) / 600) AS BIGINT) - 1, 0)
           FROM g p WHERE p.idPSX = g.idPSX AND p.slot < g.slot HAVING max(p.slot) IS NOT NULL) AS missing_slots
FROM g
"""

OPEN_SESSION_AGE = f"""
WITH a AS (
  SELECT idPSX, idSession, idSubscriber, created_at FROM ({TYPED_RECORDS})
  UNION ALL SELECT idPSX, idSession, idSubscriber, created_at FROM session_states
),
last AS (SELECT idPSX, idSession, idSubscriber, max(created_at) AS t FROM a GROUP BY ALL),
aged AS (
  SELECT idPSX, (SELECT max(created_at) FROM a) - t AS age
  FROM last JOIN ({SESSION_FINALIZE}) s USING (idPSX, idSession, idSubscriber) WHERE s.endSession IS NULL
)
SELECT idPSX, CASE WHEN age < INTERVAL 1 HOUR THEN '<1h' WHEN age < INTERVAL 6 HOUR THEN '1h-6h'
                   WHEN age < INTERVAL 24 HOUR THEN '6h-24h' WHEN age < INTERVAL 72 HOUR THEN '1d-3d'
                   ELSE '>=3d' END AS age_bucket, count(*) AS sessions
FROM aged GROUP BY ALL
"""

# Every session as merged after each day of arrival, from all rows up to that day, compared with the day before.
SESSION_CHANGE_FEED = f"""
WITH typed AS (SELECT *, {_day('created_at')} AS day FROM ({TYPED_RECORDS})),
stored AS (SELECT *, {_day('created_at')} AS day FROM session_states),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT day FROM typed UNION SELECT day FROM stored)),
ranked AS (
  SELECT t.* EXCLUDE (day), days.n, row_number() OVER (
    PARTITION BY n, idPSX, sourceFile, idSubscriber, idSession, startSession
    ORDER BY created_at DESC, upTx DESC, downTx DESC, duration DESC, endSession DESC NULLS LAST) AS rn
  FROM typed t JOIN days ON t.day <= days.day
),
parts AS (
  SELECT n, idPSX, idSession, idSubscriber, startSession, {_END_STRUCT} AS e,
         CAST(duration AS BIGINT) AS duration, upTx, downTx
  FROM ranked WHERE rn = 1
  UNION ALL
  SELECT n, idPSX, idSession, idSubscriber, startSession,
         CASE WHEN endSession IS NOT NULL THEN
           {{'created_at': endSession.created_at, 'sourceFile': endSession.sourceFile,
            'startSession': endSession.startSession, 'endSession': endSession.endSession}} END,
         duration, upTx, downTx
  FROM stored s JOIN days ON s.day <= days.day
),
merged AS (
  SELECT n, idPSX, idSession, idSubscriber, min(startSession) AS startSession, max(e).endSession AS endSession,
         CAST(sum(duration) AS BIGINT) AS duration, CAST(sum(upTx) AS BIGINT) AS upTx, CAST(sum(downTx) AS BIGINT) AS downTx
  FROM parts GROUP BY n, idPSX, idSession, idSubscriber
)
SELECT days.day, a.idPSX, a.idSession, a.idSubscriber, CASE WHEN b.n IS NULL THEN 'new' ELSE 'changed' END AS change,
       a.startSession, a.endSession, a.duration, a.upTx, a.downTx
FROM merged a JOIN days ON a.n = days.n
LEFT JOIN merged b ON b.n = a.n - 1 AND b.idPSX = a.idPSX AND b.idSession = a.idSession AND b.idSubscriber = a.idSubscriber
WHERE b.n IS NULL OR (a.startSession, a.endSession, a.duration, a.upTx, a.downTx)
      IS DISTINCT FROM (b.startSession, b.endSession, b.duration, b.upTx, b.downTx)
"""

# Running sessions counted at each day's midnight and at each start, the only instants where a peak can begin.
PEAK_CONCURRENT_SESSIONS = f"""
WITH s AS (
  SELECT idPSX, startSession AS b, coalesce(endSession, startSession + to_seconds(duration)) AS e,
         {_day('startSession')} AS day
  FROM ({SESSION_FINALIZE})
),
r AS (SELECT * FROM s WHERE e > b),
instants AS (
  SELECT DISTINCT idPSX, day, b AS t FROM r
  UNION SELECT DISTINCT idPSX, day,
    timezone('UTC', date_trunc('day', CAST(b AS TIMESTAMP) + INTERVAL 3 HOUR) - INTERVAL 3 HOUR) FROM r
),
counted AS (
  SELECT i.day, i.idPSX, i.t, count(r.b) AS n FROM instants i
  LEFT JOIN r ON r.idPSX = i.idPSX AND r.b <= i.t AND r.e > i.t GROUP BY ALL
)
SELECT day, idPSX, n AS peak, t AS peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY day, idPSX ORDER BY n DESC, t) = 1
"""

SUBSCRIBER_TRAFFIC_SPIKES = f"""
WITH u AS (SELECT idSubscriber, day, upTx + downTx AS total FROM ({SUBSCRIBER_DAILY_USAGE})),
m AS (SELECT idSubscriber, count(*) AS n, list_sort(list(total)) AS l FROM u GROUP BY idSubscriber)
SELECT idSubscriber, day, total, l[(n + 1) // 2] AS usual FROM u JOIN m USING (idSubscriber)
WHERE n >= 4 AND total > 0 AND total > 10 * l[(n + 1) // 2]
"""

DIMENSION_INTEGRITY = f"""
WITH sub AS ({SUBSCRIBER_LOOKUP}), cl AS ({CLIENT_LOOKUP}), pe AS ({PERSON_LOOKUP}),
co AS ({COMPANY_LOOKUP}), pl AS ({PLAN_LOOKUP})
SELECT 'line_without_client' AS problem, CAST(idOnPSX AS VARCHAR) AS id, idClient AS target FROM sub
WHERE NOT EXISTS (SELECT 1 FROM cl WHERE cl.userId = sub.idClient)
UNION ALL
SELECT 'client_without_plan', userId, CAST(idPlan AS VARCHAR) FROM cl
WHERE NOT EXISTS (SELECT 1 FROM pl WHERE pl.id = cl.idPlan)
UNION ALL
SELECT 'client_without_name', userId, NULL FROM cl
WHERE NOT EXISTS (SELECT 1 FROM pe WHERE pe.userId = cl.userId AND pe.name <> '')
  AND NOT EXISTS (SELECT 1 FROM co WHERE co.userId = cl.userId AND co.name <> '')
"""

BLOCKED_LINE_TRAFFIC = f"""
WITH lines AS (
  SELECT idOnPSX, coalesce(lower(trim(status)), '') AS status, created_at FROM subscriber_lines
  QUALIFY row_number() OVER (PARTITION BY idOnPSX ORDER BY created_at DESC NULLS LAST, lower(trim(idClient)) DESC NULLS LAST,
                             subscriber_lines.status DESC NULLS LAST) = 1
)
SELECT idSubscriber, status, count(*) AS sessions, max(startSession) AS last_start,
       CAST(sum(upTx) AS BIGINT) AS upTx, CAST(sum(downTx) AS BIGINT) AS downTx
FROM ({SESSION_FINALIZE}) s JOIN lines ON idSubscriber = idOnPSX AND startSession >= created_at
WHERE status <> 'active' GROUP BY ALL
"""

SIMULTANEOUS_LINE_USE = f"""
WITH r AS (
  SELECT * FROM (SELECT idSubscriber, idPSX, startSession AS b, coalesce(endSession, startSession + to_seconds(duration)) AS e
                 FROM ({SESSION_FINALIZE})) WHERE e > b
),
instants AS (SELECT idSubscriber, b AS t FROM r UNION SELECT idSubscriber, e FROM r),
counted AS (
  SELECT i.idSubscriber, i.t, count(DISTINCT r.idPSX) AS n FROM instants i
  LEFT JOIN r ON r.idSubscriber = i.idSubscriber AND r.b <= i.t AND r.e > i.t GROUP BY ALL
),
periods AS (
  SELECT *, lead(t) OVER w AS until, count(*) FILTER (n < 2) OVER w AS period
  FROM counted WINDOW w AS (PARTITION BY idSubscriber ORDER BY t)
)
SELECT idSubscriber, min(t) AS from_at, max(until) AS to_at, CAST(max(n) AS INTEGER) AS most_switches
FROM periods WHERE n >= 2 GROUP BY idSubscriber, period
"""


def _held_at_start(rows: str, exports: str, match: str, ties: str) -> str:
    """``rows`` with the export that held when the session started: the latest one by then, or else the first."""
    return f"""
SELECT * FROM ({rows}) s LEFT JOIN ({exports}) x ON {match}
QUALIFY row_number() OVER (
  PARTITION BY idPSX, idSession, idSubscriber
  ORDER BY coalesce(x.at <= startSession, false) DESC, CASE WHEN x.at <= startSession THEN x.at END DESC, x.at, {ties}) = 1"""


_LINE_THEN = _held_at_start(
    f"SELECT idPSX, idSession, idSubscriber, startSession FROM ({SESSION_FINALIZE})",
    "SELECT idOnPSX, lower(trim(idClient)) AS client, status, created_at AS at FROM subscriber_lines",
    "idOnPSX = idSubscriber", "client DESC NULLS LAST, status DESC NULLS LAST")
_ACCOUNT_THEN = _held_at_start(
    f"""SELECT idPSX, idSession, idSubscriber, startSession,
               coalesce(client, '00000000-0000-0000-0000-000000000000') AS idClient FROM ({_LINE_THEN})""",
    "SELECT * EXCLUDE (userId, created_at), lower(trim(userId)) AS userId, created_at AS at FROM client_accounts",
    "userId = idClient AND userId <> '00000000-0000-0000-0000-000000000000'",
    ", ".join(f"x.{c} DESC NULLS LAST" for c in _CLIENT_OTHERS))
_PLAN_THEN = _held_at_start(
    f"""SELECT idPSX, idSession, idSubscriber, startSession, idClient, coalesce(contract, '') AS contract,
               CAST(coalesce(idPlan, 0) AS BIGINT) AS idPlan FROM ({_ACCOUNT_THEN})""",
    "SELECT *, created_at AS at FROM tariff_plans", "id = idPlan",
    ", ".join(f"x.{c} DESC NULLS LAST" for c in ["name", "description", "createdAt", "updatedAt", "closedAt", "enabled", "attrs"]))

TARIFF_AT_SESSION_START = f"""
SELECT idPSX, idSession, idSubscriber, startSession, idClient, contract, idPlan, coalesce(name, '') AS planName FROM ({_PLAN_THEN})
"""

# Every offset between a partition's first and last, in runs of one status.
TOPIC_OFFSET_LEDGER = f"""
WITH received AS (
  SELECT topic_partition, msg_offset, CASE WHEN {_MESSAGE_VALID} THEN 'staged' ELSE 'rejected' END AS status FROM ({_DISTINCT_MESSAGES})
),
every AS (
  SELECT topic_partition, unnest(generate_series(min(msg_offset), max(msg_offset))) AS msg_offset FROM received GROUP BY topic_partition
),
told AS (
  SELECT topic_partition, msg_offset, coalesce(status, 'missing') AS status FROM every LEFT JOIN received USING (topic_partition, msg_offset)
)
SELECT topic_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, status
FROM (SELECT *, msg_offset - row_number() OVER (PARTITION BY topic_partition, status ORDER BY msg_offset) AS run FROM told)
GROUP BY topic_partition, status, run
"""

# Files of every half hour arrive a week late; all others as they were first delivered.
ARCHIVE_RESEND = SESSION_FINALIZE.replace("FROM flow_staging", """FROM (
  SELECT * REPLACE (CASE WHEN contains(sourceFile, ':30:00.') THEN created_at + INTERVAL 168 HOUR ELSE created_at END AS created_at)
  FROM flow_staging)""")

LINE_STATEMENT = f"""
SELECT * FROM ({LATEST_RECORDS})
WHERE idSubscriber IN (9000042, 10000005) AND {_day('startSession')} BETWEEN 20250513 AND 20250514
"""
