"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result directly from the raw tables,
registered as views under their own names; the tests compare the Spark job
with it. ``ADMITTED_EVENTS`` is the shared prefix: distinct log lines, blank
text turned to NULL, values cast to the staging types, and rows that break a
staging rule left out.
"""

_TEXT_WIDTHS = {
    "artist": 255, "auth": 10, "firstName": 255, "gender": 10, "lastName": 255, "level": 10,
    "location": 255, "method": 10, "page": 50, "song": 500, "userAgent": 500,
}


def _blank(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[\\t\\n\\x0B\\f\\r ]*') THEN NULL ELSE {c} END AS {c}"


_CLEAN = ",\n    ".join(
    ["log_file", "line_no"]
    + [_blank(c) for c in _TEXT_WIDTHS]
    + ["itemInSession", "length", "registration", "sessionId", "status", "ts", _blank("userId")]
)
_WIDTH_OK = "\n  AND ".join(f"coalesce(strlen({c}), 0) <= {n}" for c, n in _TEXT_WIDTHS.items())

ADMITTED_EVENTS = f"""
WITH lines AS (SELECT DISTINCT * FROM listen_events),
cleaned AS (
  SELECT
    {_CLEAN}
  FROM lines
),
typed AS (
  SELECT *,
    TRY_CAST(itemInSession AS INTEGER) AS item_i,
    TRY_CAST(sessionId AS INTEGER) AS session_i,
    TRY_CAST(status AS INTEGER) AS status_i,
    TRY_CAST(length AS DECIMAL(9,5)) AS length_d,
    TRY_CAST(userId AS INTEGER) AS user_i
  FROM cleaned
),
admitted AS (
  SELECT log_file, line_no, artist, auth, firstName, gender, item_i AS itemInSession, lastName,
    length_d AS length, level, location, method, page, registration, session_i AS sessionId, song,
    status_i AS status, ts, userAgent, user_i AS userId
  FROM typed
  WHERE ts IS NOT NULL AND sessionId IS NOT NULL
  AND (itemInSession IS NULL OR item_i IS NOT NULL)
  AND (sessionId IS NULL OR session_i IS NOT NULL)
  AND (status IS NULL OR status_i IS NOT NULL)
  AND (length IS NULL OR length_d IS NOT NULL)
  AND (userId IS NULL OR user_i IS NOT NULL)
  AND {_WIDTH_OK}
),
plays AS (SELECT * FROM admitted WHERE page = 'NextSong')
"""

_START = "(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000))"
_DATE = f"CAST({_START} AS DATE)"

FILTER_PLAYS = ADMITTED_EVENTS + """
SELECT log_file, line_no, userId, sessionId, ts, level, song, artist FROM plays
"""

BUILD_USERS = ADMITTED_EVENTS + """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM plays WHERE userId IS NOT NULL
"""

BUILD_TIME = ADMITTED_EVENTS + f"""
SELECT start_time,
  CAST(hour(start_time) AS SMALLINT) AS hour, CAST(day(start_time) AS SMALLINT) AS day,
  CAST(weekofyear(start_time) AS SMALLINT) AS week, CAST(month(start_time) AS SMALLINT) AS month,
  CAST(year(start_time) AS SMALLINT) AS year, CAST(dayofweek(start_time) AS SMALLINT) AS weekday
FROM (SELECT DISTINCT {_START} AS start_time FROM plays)
"""

PLAY_START_TIMES = ADMITTED_EVENTS + f"""
SELECT log_file, line_no, ts, {_START} AS start_time, CAST(ts % 1000 AS INTEGER) AS ms_dropped FROM plays
"""

PAGE_ACTIVITY_COUNTS = ADMITTED_EVENTS + f"""
SELECT {_DATE} AS event_date, page, auth, count(*) AS n_events, count(DISTINCT userId) AS n_listeners
FROM admitted GROUP BY ALL
"""

ERROR_EVENTS_BY_DAY = ADMITTED_EVENTS + f"""
SELECT {_DATE} AS event_date, status, count(*) AS n_events, count(DISTINCT userId) AS n_listeners,
  list_sort(list_distinct(list(page))) AS pages
FROM admitted WHERE status IS NOT NULL AND status <> 200 GROUP BY ALL
"""

SESSION_SUMMARY = ADMITTED_EVENTS + """
SELECT userId AS user_id, sessionId AS session_id, count(*) AS n_events,
  count(*) FILTER (WHERE page = 'NextSong') AS n_plays, min(ts) AS first_ts, max(ts) AS last_ts,
  (max(ts) - min(ts)) / 1000.0 AS span_seconds,
  CAST(sum(length) FILTER (WHERE page = 'NextSong') AS DECIMAL(38,5)) AS listened_seconds,
  count(DISTINCT song) FILTER (WHERE page = 'NextSong') AS distinct_songs
FROM admitted GROUP BY userId, sessionId
"""

LISTENER_LISTENING_TIME = ADMITTED_EVENTS + f"""
SELECT userId AS user_id, count(*) AS n_plays, CAST(sum(length) AS DECIMAL(38,5)) AS listened_seconds,
  count(DISTINCT {_DATE}) AS n_days, count(DISTINCT sessionId) AS n_sessions,
  CAST(sum(length) AS DOUBLE) / count(length) AS avg_play_seconds
FROM plays WHERE userId IS NOT NULL GROUP BY userId
"""

NEW_LISTENERS_BY_DAY = ADMITTED_EVENTS + f"""
, firsts AS (SELECT userId, min(ts) AS ts FROM plays WHERE userId IS NOT NULL GROUP BY userId),
per_day AS (SELECT {_DATE} AS play_date, count(*) AS new_listeners FROM firsts GROUP BY 1)
SELECT play_date, new_listeners,
  CAST(sum(new_listeners) OVER (ORDER BY play_date) AS BIGINT) AS cumulative_listeners
FROM per_day
"""

DAILY_ACTIVE_LISTENERS = ADMITTED_EVENTS + f"""
, ud AS (SELECT DISTINCT userId, {_DATE} AS d FROM plays WHERE userId IS NOT NULL),
days AS (SELECT {_DATE} AS play_date, count(*) AS n_plays, count(DISTINCT userId) AS dau
         FROM plays WHERE userId IS NOT NULL GROUP BY 1)
SELECT play_date, dau,
  (SELECT count(DISTINCT userId) FROM ud WHERE ud.d BETWEEN days.play_date - 6 AND days.play_date) AS wau,
  n_plays
FROM days
"""

SAME_SECOND_PLAYS = ADMITTED_EVENTS + f"""
SELECT userId AS user_id, sessionId AS session_id, {_START} AS start_time, level, location,
  userAgent AS user_agent, song, count(*) AS n_lines
FROM plays GROUP BY ALL HAVING count(*) >= 2
"""

LATE_EVENTS = f"""
WITH lines AS (SELECT DISTINCT log_file, line_no, ts FROM listen_events WHERE ts IS NOT NULL),
dated AS (SELECT log_file, line_no, {_DATE} AS event_date,
  CAST(regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_date FROM lines)
SELECT log_file, line_no, event_date, file_date, CAST(file_date - event_date AS INTEGER) AS days_late
FROM dated WHERE file_date > event_date
"""

LATE_FILE_ARRIVALS = """
WITH per AS (
  SELECT log_file, count(*) AS n_arrivals, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
    CAST(floor(epoch(min(arrived_at) - (CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) + 1))
      / 3600) AS BIGINT) AS hours_late
  FROM log_arrivals GROUP BY log_file)
SELECT * FROM per WHERE n_arrivals > 1 OR hours_late >= 24
"""

DUPLICATE_EVENTS = """
WITH per_line AS (SELECT log_file, line_no, count(*) AS n_copies FROM listen_events GROUP BY ALL),
per_file AS (SELECT log_file, min(n_copies) >= 2 AS whole_file FROM per_line GROUP BY log_file)
SELECT log_file, line_no, n_copies, whole_file FROM per_line JOIN per_file USING (log_file)
WHERE n_copies >= 2
"""

LIST_SOURCE_FILES = """
SELECT DISTINCT path, CAST(coalesce(octet_length(body), 0) AS BIGINT) AS length,
  CAST(length(path) - length(replace(path, '/', '')) AS INTEGER) AS depth
FROM song_files
"""

PLAYS_BY_SESSION_LENGTH = f"""
SELECT CAST((last_ts - first_ts) // 1800000 * 30 AS BIGINT) AS from_minutes, count(*) AS n_sessions,
  CAST(sum(n_plays) AS BIGINT) AS n_plays, sum(n_plays) / count(*) AS avg_plays
FROM ({SESSION_SUMMARY}) WHERE n_plays >= 1 GROUP BY 1
"""

PEAK_CONCURRENT_PLAYS = ADMITTED_EVENTS + f""",
running AS (
  SELECT s.ts, count(*) AS n
  FROM (SELECT DISTINCT ts FROM plays WHERE length > 0) s
  JOIN plays p ON p.ts <= s.ts AND p.ts + 1000 * p.length > s.ts AND p.length > 0
  GROUP BY s.ts
)
SELECT {_DATE} AS play_date, max(n) AS peak_plays, arg_min(ts, (-n, ts)) AS peak_at FROM running GROUP BY 1
"""
