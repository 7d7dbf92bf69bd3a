"""Plain SQL statements of what the analyses return, for checking them in another engine.

Each constant is one DuckDB statement over views named ``log_files``,
``log_lines`` and ``pair_watch``.  They state results, not plans: windows over
whole groups and self-joins that would not scale are fine here, because they
only run on small test tables.  The tests compare each Spark job with its
statement row by row.
"""

# White space removed around a token, as a DuckDB expression.
_WS = "' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)"

# A token read as a double: decimal and exponent forms, nan and inf in any case.
_NUM = (
    "CASE WHEN regexp_full_match(trim(t, {ws}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim(t, {ws}) AS DOUBLE) "
    "WHEN regexp_full_match(lower(trim(t, {ws})), '[+-]?nan') THEN 'nan'::DOUBLE "
    "WHEN regexp_full_match(lower(trim(t, {ws})), '\\+?inf(inity)?') THEN 'inf'::DOUBLE "
    "WHEN regexp_full_match(lower(trim(t, {ws})), '-inf(inity)?') THEN '-inf'::DOUBLE END"
).format(ws=_WS)

_FIELDS = [
    "p1", "p2", "time", "p1x", "p1y", "p1z", "p1vx", "p1vy", "p1vz", "p1r",
    "p2x", "p2y", "p2z", "p2vx", "p2vy", "p2vz", "p2r",
]
_FIELD_LIST = ", ".join(f'v[{i + 2}] AS "{f}"' for i, f in enumerate(_FIELDS))


def _ok(*cols: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in cols)


_DIST = (
    f"CASE WHEN {_ok('p1x', 'p1y', 'p1z', 'p2x', 'p2y', 'p2z')} THEN "
    "sqrt((p1x - p2x) * (p1x - p2x) + (p1y - p2y) * (p1y - p2y) + (p1z - p2z) * (p1z - p2z)) END"
)
_OVERLAP = f"CASE WHEN {_ok('p1r', 'p2r')} THEN ({_DIST}) < p1r + p2r END"

# Current delivery per path, its lines once per line_no, typed event lines and valid events.
BASE = f"""
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY opened_at DESC, file_id DESC) AS rn,
           count(*) OVER (PARTITION BY path) AS n_deliveries
    FROM log_files) WHERE rn = 1
), lines AS (
  SELECT c.path, l.file_id, l.line_no, any_value(l.line) AS line
  FROM log_lines l JOIN cur c USING (file_id) GROUP BY c.path, l.file_id, l.line_no
), evl AS (
  SELECT path, file_id, line_no, line,
         list_transform(string_split(line, ' '), lambda t: {_NUM}) AS v
  FROM lines WHERE line_no > 1
), ev AS (
  SELECT path, file_id, line_no, line, {_FIELD_LIST} FROM evl
), valid AS (
  SELECT *, {_OVERLAP} AS is_overlap FROM ev
  WHERE p1 IS NOT NULL AND p2 IS NOT NULL AND isfinite("time")
), seq AS (
  SELECT *, row_number() OVER w - 1 AS event_index,
         lead("time") OVER w - "time" AS delta_t,
         count(*) OVER (PARTITION BY p1, p2) AS n_in_pair
  FROM valid WINDOW w AS (PARTITION BY p1, p2 ORDER BY "time", path, line_no)
), gaps AS (
  SELECT p1, p2, event_index, is_overlap, delta_t, n_in_pair FROM seq WHERE delta_t IS NOT NULL
), hits AS (
  SELECT p1 AS particle, "time" FROM valid UNION ALL SELECT p2 AS particle, "time" FROM valid
), watch AS (
  SELECT watch_id,
         (SELECT {_NUM} FROM (SELECT replace(p1_text, '"', '') AS t)) AS p1,
         (SELECT {_NUM} FROM (SELECT replace(p2_text, '"', '') AS t)) AS p2,
         coalesce(drop_last, false) AS drop_last
  FROM pair_watch
)
"""

CURRENT_DELIVERIES = BASE + "SELECT path, file_id, opened_at, landed_at, n_deliveries FROM cur"

SCAN_LOG_LINES = BASE + "SELECT path, line_no, line FROM lines"

FILE_HEADERS = BASE + (
    "SELECT path, line AS header, len(string_split(line, ' '))::BIGINT AS n_tokens FROM lines WHERE line_no = 1"
)

PARSE_CORE_EVENTS = BASE + 'SELECT path, line_no, p1, p2, "time" FROM ev'

DETECT_LAYOUT = BASE + """
SELECT path, max(len(string_split(line, ' ')))::BIGINT AS max_tokens,
       max(len(string_split(line, ' '))) > 5 AS is_wide
FROM lines WHERE line_no > 1 GROUP BY path
"""

LOADER_DUPLICATE_ROWS = """
SELECT file_id, line_no, count(*) AS n_rows, count(DISTINCT line) AS n_texts
FROM log_lines GROUP BY file_id, line_no HAVING count(*) > 1
"""

REDELIVERY_CHANGES = """
WITH d AS (
  SELECT path, count(*) AS n_deliveries,
         arg_min(file_id, (opened_at, file_id)) AS first_file_id,
         arg_max(file_id, (opened_at, file_id)) AS last_file_id
  FROM log_files GROUP BY path HAVING count(*) >= 2
), a AS (
  SELECT d.path, l.line_no, any_value(l.line) AS line FROM d JOIN log_lines l ON l.file_id = d.first_file_id
  GROUP BY d.path, l.line_no
), b AS (
  SELECT d.path, l.line_no, any_value(l.line) AS line FROM d JOIN log_lines l ON l.file_id = d.last_file_id
  GROUP BY d.path, l.line_no
)
SELECT d.path, d.n_deliveries, d.first_file_id, d.last_file_id,
  (SELECT count(*) FROM a WHERE a.path = d.path) AS first_lines,
  (SELECT count(*) FROM b WHERE b.path = d.path) AS last_lines,
  (SELECT count(*) FROM b WHERE b.path = d.path AND NOT EXISTS
     (SELECT 1 FROM a WHERE a.path = b.path AND a.line_no = b.line_no)) AS n_added,
  (SELECT count(*) FROM a WHERE a.path = d.path AND NOT EXISTS
     (SELECT 1 FROM b WHERE a.path = b.path AND a.line_no = b.line_no)) AS n_removed,
  (SELECT count(*) FROM a JOIN b ON a.path = b.path AND a.line_no = b.line_no
     WHERE a.path = d.path AND a.line <> b.line) AS n_changed
FROM d
"""

OUT_OF_ORDER_EVENTS = BASE + """
SELECT path, line_no, "time", prev_time FROM (
  SELECT path, line_no, "time", lag("time") OVER (PARTITION BY path ORDER BY line_no) AS prev_time FROM valid)
WHERE "time" < prev_time
"""

REPEATED_EVENT_LINES = BASE + f"""
SELECT a.path, a.line_no, a.line FROM lines a JOIN lines b ON a.path = b.path AND b.line_no = a.line_no - 1
WHERE a.line_no >= 3 AND a.line = b.line AND trim(a.line, {_WS}) <> ''
"""

RADIUS_CONFLICTS = BASE + """
SELECT particle, count(DISTINCT r) AS n_radii, min(r) AS min_radius, max(r) AS max_radius FROM (
  SELECT p1 AS particle, p1r AS r FROM valid UNION ALL SELECT p2, p2r FROM valid)
WHERE r IS NOT NULL AND NOT isnan(r) GROUP BY particle HAVING count(DISTINCT r) >= 2
"""

LATE_DELIVERIES = """
SELECT file_id, path,
  CASE WHEN landed_at IS NOT NULL THEN (epoch_us(landed_at) - epoch_us(opened_at)) / 3.6e9 END AS delay_hours,
  CASE WHEN landed_at IS NULL THEN 'missing' ELSE 'late' END AS reason
FROM log_files WHERE landed_at IS NULL OR landed_at > opened_at + INTERVAL 24 HOUR
"""

OVERLAP_FLAGS = BASE + f"SELECT path, line_no, {_DIST} AS distance, {_OVERLAP} AS is_overlap FROM ev"

PAIR_TIMELINE = BASE + 'SELECT event_index, "time", is_overlap, path, line_no FROM seq WHERE p1 = 2 AND p2 = 7'

PAIR_GAPS = BASE + "SELECT event_index, is_overlap, delta_t FROM gaps WHERE p1 = 2 AND p2 = 7"

PAIR_GAPS_DROP_LAST = BASE + (
    "SELECT event_index, is_overlap, delta_t FROM gaps WHERE p1 = 2 AND p2 = 7 AND event_index < n_in_pair - 2"
)

PAIR_GAP_SERIES = BASE + """
SELECT CASE WHEN is_overlap THEN 'overlapping' ELSE 'clear' END AS series, event_index, delta_t
FROM gaps WHERE p1 = 2 AND p2 = 7 AND is_overlap IS NOT NULL
"""

ALL_PAIR_GAPS = BASE + "SELECT p1, p2, event_index, is_overlap, delta_t FROM gaps"

MIN_GAP_PER_PAIR = BASE + """
SELECT p1, p2, n_gaps, min_delta_t, b.i AS event_index, b.o AS is_overlap FROM (
  SELECT p1, p2, count(*) AS n_gaps, min(delta_t) AS min_delta_t,
         arg_min({'i': event_index, 'o': is_overlap}, (delta_t, event_index)) AS b
  FROM gaps GROUP BY p1, p2)
"""

PAIR_GAP_STATS = BASE + """
SELECT p1, p2, count(*) AS n_gaps, count(*) FILTER (WHERE delta_t = 0) AS n_zero_gaps,
       min(delta_t) AS min_delta_t, max(delta_t) AS max_delta_t, avg(delta_t) AS mean_delta_t,
       count(*) FILTER (WHERE is_overlap) AS n_overlapping
FROM gaps GROUP BY p1, p2
"""

GAP_HISTOGRAM = BASE + """
SELECT CASE WHEN delta_t > 0 THEN floor(log10(delta_t))::BIGINT END AS decade, count(*) AS n_gaps
FROM gaps GROUP BY 1
"""

SMALLEST_GAPS = BASE + """
SELECT p1, p2, event_index, is_overlap, delta_t FROM gaps ORDER BY delta_t, p1, p2, event_index LIMIT 20
"""

CONTACT_EPISODES = BASE + """
SELECT p1, p2, episode_index, min("time") AS start_time, max("time") AS end_time, count(*) AS n_events,
       count(*) FILTER (WHERE is_overlap) AS n_overlapping
FROM (
  SELECT *, sum(st) OVER (PARTITION BY p1, p2 ORDER BY "time", path, line_no) - 1 AS episode_index FROM (
    SELECT *, CASE WHEN lag("time") OVER w IS NULL OR "time" - lag("time") OVER w > 1.0 THEN 1 ELSE 0 END AS st
    FROM valid WINDOW w AS (PARTITION BY p1, p2 ORDER BY "time", path, line_no)))
GROUP BY p1, p2, episode_index
"""

STUCK_PAIRS = BASE + """
, r AS (
  SELECT *, sum(CASE WHEN is_overlap THEN 0 ELSE 1 END)
              OVER (PARTITION BY p1, p2 ORDER BY "time", path, line_no) AS run_id
  FROM valid
), runs AS (
  SELECT p1, p2, run_id, count(*) AS len, min("time") AS s, max("time") AS e FROM r WHERE is_overlap
  GROUP BY p1, p2, run_id
)
SELECT p1, p2, max(len) AS longest_run, arg_max(s, (len, -run_id)) AS run_start, arg_max(e, (len, -run_id)) AS run_end
FROM runs GROUP BY p1, p2 HAVING max(len) >= 5
"""

PAIR_SUMMARY = BASE + 'SELECT p1, p2, count(*) AS n_events, max("time") - min("time") AS span FROM valid GROUP BY p1, p2'

PAIR_COUNTS = BASE + "SELECT p1, p2, count(*) AS n_events FROM valid GROUP BY p1, p2"

PAIR_SPAN = BASE + 'SELECT p1, p2, max("time") - min("time") AS span FROM valid GROUP BY p1, p2'

PAIR_FIRST_EVENT = BASE + 'SELECT p1, p2, min("time") AS "time" FROM valid GROUP BY p1, p2'

PAIR_LAST_EVENT = BASE + 'SELECT p1, p2, max("time") AS "time" FROM valid GROUP BY p1, p2'

EVENTS_AFTER_FIRST = BASE + """
SELECT path, line_no, p1, p2, "time" FROM (
  SELECT *, min("time") OVER (PARTITION BY p1, p2) AS m FROM valid) WHERE "time" > m
"""

EVENTS_BEFORE_LAST = BASE + """
SELECT path, line_no, p1, p2, "time" FROM (
  SELECT *, max("time") OVER (PARTITION BY p1, p2) AS m FROM valid) WHERE "time" < m
"""

PAIR_EVENTS = BASE + 'SELECT path, line_no, p1, p2, "time" FROM ev WHERE p1 = 2 AND p2 = 7'

PAIR_REVERSALS = BASE + """
SELECT a.p1 AS p_low, a.p2 AS p_high, a.n AS n_forward, b.n AS n_backward
FROM (SELECT p1, p2, count(*) AS n FROM valid GROUP BY p1, p2) a
JOIN (SELECT p1, p2, count(*) AS n FROM valid GROUP BY p1, p2) b ON a.p1 = b.p2 AND a.p2 = b.p1
WHERE a.p1 < a.p2
"""

SELF_PAIR_EVENTS = BASE + """
SELECT p1 AS particle, count(*) AS n_events, min("time") AS first_time, max("time") AS last_time
FROM valid WHERE p1 = p2 GROUP BY p1
"""

PAIR_EVENT_RATE = BASE + """
SELECT p1, p2, count(*) AS n_events, max("time") - min("time") AS span,
       (count(*) - 1) / (max("time") - min("time")) AS rate
FROM valid GROUP BY p1, p2 HAVING count(*) >= 2 AND max("time") - min("time") > 0
"""

PARTICLE_HITS = BASE + 'SELECT particle, "time" FROM hits'

PARTICLE_COUNTS = BASE + "SELECT particle, count(*) AS n_collisions FROM hits GROUP BY particle"

COLLISION_COUNT_FREQUENCY = BASE + """
SELECT n_collisions, count(*) AS n_particles FROM (SELECT particle, count(*) AS n_collisions FROM hits GROUP BY particle)
GROUP BY n_collisions
"""

COLLISION_COUNT_HISTOGRAM = BASE + """
SELECT (30 * floor(n_collisions / 30))::BIGINT AS bucket_start, count(*) AS n_particles
FROM (SELECT particle, count(*) AS n_collisions FROM hits GROUP BY particle) GROUP BY 1
"""

TOP_PARTICLES = BASE + """
SELECT particle, count(*) AS n_collisions FROM hits GROUP BY particle ORDER BY n_collisions DESC, particle LIMIT 20
"""

PARTICLE_FIRST_SEEN = BASE + 'SELECT particle, min("time") AS "time" FROM hits GROUP BY particle'

PARTICLE_LAST_SEEN = BASE + 'SELECT particle, max("time") AS "time" FROM hits GROUP BY particle'

DISTINCT_HITS = BASE + 'SELECT DISTINCT particle, "time" FROM hits'

HITS_AFTER_FIRST = BASE + """
SELECT DISTINCT particle, "time" FROM (SELECT *, min("time") OVER (PARTITION BY particle) AS m FROM hits)
WHERE "time" > m
"""

HITS_BEFORE_LAST = BASE + """
SELECT DISTINCT particle, "time" FROM (SELECT *, max("time") OVER (PARTITION BY particle) AS m FROM hits)
WHERE "time" < m
"""

PARTICLE_TRIMMED_SUMS = BASE + """
SELECT particle, count(*) FILTER (WHERE "time" > lo) AS n_intervals,
       sum("time") FILTER (WHERE "time" > lo) AS sum_after_first,
       sum("time") FILTER (WHERE "time" < hi) AS sum_before_last
FROM (SELECT *, min("time") OVER (PARTITION BY particle) AS lo, max("time") OVER (PARTITION BY particle) AS hi
      FROM (SELECT DISTINCT particle, "time" FROM hits))
GROUP BY particle HAVING count(*) >= 2
"""

PARTICLE_MEAN_INTERVAL = BASE + """
SELECT particle, (max("time") - min("time")) / (count(DISTINCT "time") - 1) AS mean_interval
FROM hits GROUP BY particle HAVING count(DISTINCT "time") >= 2
"""

SORTED_MEAN_INTERVALS = BASE + """
SELECT (max("time") - min("time")) / (count(DISTINCT "time") - 1) AS mean_interval
FROM hits GROUP BY particle HAVING count(DISTINCT "time") >= 2 ORDER BY mean_interval
"""

UNIQUE_PARTICLE_CURVE = BASE + """
SELECT particle, t AS "time", row_number() OVER (ORDER BY t, particle) - 1 AS arrival_index
FROM (SELECT particle, min("time") AS t FROM hits GROUP BY particle)
"""

PARTICLE_PARTNERS = BASE + """
SELECT particle, count(*) AS n_events, count(DISTINCT other) AS n_partners FROM (
  SELECT p1 AS particle, CASE WHEN p1 <> p2 THEN p2 END AS other FROM valid
  UNION ALL SELECT p2, p1 FROM valid WHERE p1 <> p2)
GROUP BY particle
"""

MAX_TIME = BASE + 'SELECT max("time") AS max_time FROM valid'

_BINNED = """
, binned AS (
  SELECT valid.*, w, least(ceil("time" / w), {bins})::BIGINT AS b
  FROM valid, (SELECT max("time") / {bins}.0 AS w FROM valid) m WHERE w > 0
)
"""

TIME_HISTOGRAM = BASE + _BINNED.format(bins=5000) + """
SELECT b AS bin, b * any_value(w) AS bin_end, count(*) AS n_events FROM binned GROUP BY b
"""

PHASE_HISTOGRAM = BASE + _BINNED.format(bins=5000) + """
SELECT ((b - 1) % 50 + 50) % 50 / 10.0 AS phase, count(*) AS n_events FROM binned GROUP BY 1
"""

EVENTS_PER_STEP = BASE + _BINNED.format(bins=100) + """
SELECT b AS step, b * any_value(w) AS step_end, count(*) AS n_events,
       count(*) FILTER (WHERE is_overlap) AS n_overlapping, count(DISTINCT (p1, p2)) AS n_pairs
FROM binned GROUP BY b
"""

OVERLAP_BY_TIME_BIN = BASE + _BINNED.format(bins=5000) + """
SELECT b AS bin, count(*) AS n_events, count(is_overlap) AS n_flagged,
       count(*) FILTER (WHERE is_overlap) AS n_overlapping
FROM binned GROUP BY b
"""

CUMULATIVE_EVENT_CURVE = BASE + """
SELECT row_number() OVER (ORDER BY path, line_no) AS cumulative_events, "time" FROM ev
"""

INGEST_COLLISION_LOGS = BASE + f"""
SELECT row_number() OVER (ORDER BY path, line_no) AS seq, path, line_no,
       {", ".join(f'"{f}"' for f in _FIELDS)} FROM ev
"""

EXPORT_EVENTS_CSV = BASE + f"""
SELECT row_number() OVER (ORDER BY path, line_no) - 1 AS row_index,
       {", ".join(f'"{f}"' for f in _FIELDS)} FROM ev
"""

COLLISION_REPORT = BASE + """
SELECT p1, p2, count(*) AS n_events, max("time") - min("time") AS span FROM valid GROUP BY p1, p2
ORDER BY n_events DESC, p1, p2 LIMIT 20
"""

TOP_PAIRS = COLLISION_REPORT

NORMALIZE_PAIR_WATCH = BASE + """
SELECT watch_id, p1, p2, drop_last, p1 IS NOT NULL AND p2 IS NOT NULL AS usable,
  CASE WHEN p1 IS NOT NULL AND p2 IS NOT NULL THEN
    min(watch_id) FILTER (WHERE p1 IS NOT NULL AND p2 IS NOT NULL) OVER (PARTITION BY p1, p2, drop_last) END
    AS first_watch_id
FROM watch
"""

PAIR_WATCH_GAPS = BASE + """
SELECT w.watch_id, w.p1, w.p2, g.event_index, g.is_overlap, g.delta_t
FROM watch w JOIN gaps g ON g.p1 = w.p1 AND g.p2 = w.p2
WHERE NOT w.drop_last OR g.event_index < g.n_in_pair - 2
"""

PAIR_WATCH_SUMMARY = BASE + """
SELECT w.watch_id, w.p1, w.p2,
  (SELECT count(*) FROM valid v WHERE v.p1 = w.p1 AND v.p2 = w.p2) AS n_events,
  (SELECT count(*) FROM gaps g WHERE g.p1 = w.p1 AND g.p2 = w.p2
      AND (NOT w.drop_last OR g.event_index < g.n_in_pair - 2)) AS n_gaps,
  (SELECT min(delta_t) FROM gaps g WHERE g.p1 = w.p1 AND g.p2 = w.p2
      AND (NOT w.drop_last OR g.event_index < g.n_in_pair - 2)) AS min_delta_t
FROM watch w WHERE w.p1 IS NOT NULL AND w.p2 IS NOT NULL
"""

_FILE_STATS = """
, fs AS (
  SELECT c.path, c.rank, c.segment, c.producer,
    (SELECT count(*) FROM ev WHERE ev.path = c.path) AS n_lines,
    (SELECT count(*) FROM valid WHERE valid.path = c.path) AS n_valid,
    (SELECT min("time") FROM valid WHERE valid.path = c.path) AS min_time,
    (SELECT max("time") FROM valid WHERE valid.path = c.path) AS max_time
  FROM cur c
)
"""

EVENTS_BY_RANK_SEGMENT = BASE + _FILE_STATS + (
    "SELECT path, rank, segment, n_lines, n_valid, min_time, max_time FROM fs"
)

EVENTS_BY_PRODUCER = BASE + _FILE_STATS + """
SELECT producer, count(*) AS n_files, sum(n_lines)::BIGINT AS n_lines, sum(n_valid)::BIGINT AS n_valid,
       (sum(n_lines) - sum(n_valid))::BIGINT AS n_invalid
FROM fs GROUP BY producer
"""

RANK_SEGMENT_COVERAGE = """
SELECT rank, count(DISTINCT segment) AS n_segments, max(segment) AS max_segment,
       max(segment) + 1 - count(DISTINCT segment) AS missing
FROM log_files GROUP BY rank
"""

MANIFEST_RECONCILIATION = f"""
WITH pf AS (
  SELECT file_id, count(DISTINCT line_no) AS actual_lines,
         max(len(string_split(line, ' '))) FILTER (WHERE line_no > 1) AS max_tokens
  FROM log_lines GROUP BY file_id
), m AS (
  SELECT f.file_id, f.path, f.n_lines AS claimed_lines, coalesce(pf.actual_lines, 0) AS actual_lines,
         lower(trim(f.layout, {_WS})) AS declared_layout, pf.max_tokens::BIGINT AS max_tokens,
         CASE WHEN pf.max_tokens > 5 THEN 'wide' WHEN pf.max_tokens IS NOT NULL THEN 'narrow' END AS detected_layout
  FROM log_files f LEFT JOIN pf USING (file_id)
)
SELECT *, coalesce(claimed_lines = actual_lines AND declared_layout = detected_layout, false) AS ok FROM m
"""

BAD_LINE_QUARANTINE = BASE + f"""
SELECT path, line_no, line,
  CASE WHEN trim(line, {_WS}) = '' THEN 'blank' WHEN p1 IS NULL OR p2 IS NULL THEN 'bad_id' ELSE 'bad_time' END AS reason
FROM ev WHERE NOT (p1 IS NOT NULL AND p2 IS NOT NULL AND coalesce(isfinite("time"), false))
"""

STREAMING_PAIR_COUNTS = BASE + """
SELECT p1, p2, count(*) AS n_events, min("time") AS first_time, max("time") AS last_time FROM valid GROUP BY p1, p2
"""

STREAMING_TIME_BINS = BASE + 'SELECT floor("time")::DOUBLE AS bin_start, count(*) AS n_events FROM valid GROUP BY 1'

STREAMING_FIRST_SEEN = BASE + 'SELECT particle, min("time") AS first_time, count(*) AS n_hits FROM hits GROUP BY particle'

STREAMING_QUARANTINE = BAD_LINE_QUARANTINE

STREAMING_EVENT_INGEST = BASE + f"""
SELECT path, line_no, file_id, {", ".join(f'"{f}"' for f in _FIELDS)} FROM ev
"""

INCREMENTAL_EVENT_LOAD = STREAMING_EVENT_INGEST

INCREMENTAL_PAIR_GAPS = BASE + "SELECT p1, p2, event_index, delta_t FROM gaps"

STREAMING_LANDING_MONITOR = """
WITH pf AS (
  SELECT file_id, count(DISTINCT line_no) AS n FROM log_lines WHERE line_no > 1 GROUP BY file_id
), f AS (
  SELECT lf.*, min(opened_at) OVER (PARTITION BY path) AS first_open FROM log_files lf
)
SELECT make_timestamp((epoch_us(landed_at) // 3600000000) * 3600000000) AS hour, count(*) AS n_files,
       coalesce(sum(pf.n), 0)::BIGINT AS n_lines, count(*) FILTER (WHERE opened_at > first_open) AS n_redeliveries
FROM f LEFT JOIN pf USING (file_id) WHERE landed_at IS NOT NULL GROUP BY 1
"""

EVENTS_PER_RANK_STEP = BASE + _BINNED.format(bins=100) + """
, rs AS (
  SELECT c.rank, b AS step, b * any_value(w) AS step_end, count(*) AS n_events,
         count(DISTINCT binned.path) AS n_files
  FROM binned JOIN cur c USING (path) GROUP BY c.rank, b
)
SELECT rank, step, step_end, n_events, n_files, n_events / sum(n_events) OVER (PARTITION BY step) AS share
FROM rs
"""

_KIN_OK = " AND ".join(
    f"isfinite({c})" for c in ["p1x", "p1y", "p1z", "p1vx", "p1vy", "p1vz", "p2x", "p2y", "p2z", "p2vx", "p2vy", "p2vz"]
)

CONTACT_VELOCITY = BASE + f"""
, rel AS (
  SELECT path, line_no, p1, p2, "time", {_KIN_OK} AS finite,
         p2x - p1x AS nx, p2y - p1y AS ny, p2z - p1z AS nz,
         p1vx - p2vx AS vx, p1vy - p2vy AS vy, p1vz - p2vz AS vz
  FROM valid
), kin AS (
  SELECT *, CASE WHEN finite AND sqrt(nx * nx + ny * ny + nz * nz) > 0
                 THEN (vx * nx + vy * ny + vz * nz) / sqrt(nx * nx + ny * ny + nz * nz) END AS vn,
            CASE WHEN finite THEN vx * vx + vy * vy + vz * vz END AS v2
  FROM rel
)
SELECT path, line_no, p1, p2, "time", vn AS normal_speed,
       CASE WHEN vn IS NOT NULL THEN sqrt(greatest(v2 - vn * vn, 0)) END AS tangential_speed,
       CASE WHEN vn IS NOT NULL THEN sqrt(v2) END AS relative_speed
FROM kin
"""

PAIR_CONTACT_VELOCITY = f"""
WITH cv AS ({CONTACT_VELOCITY})
SELECT p1, p2, count(*) AS n_events, count(normal_speed) AS n_measured,
       avg(normal_speed) AS mean_normal_speed, max(normal_speed) AS max_normal_speed,
       avg(tangential_speed) AS mean_tangential_speed
FROM cv GROUP BY p1, p2
"""

GRANULAR_TEMPERATURE = BASE + _BINNED.format(bins=100) + """
, readings AS (
  SELECT b, w, p1vx AS vx, p1vy AS vy, p1vz AS vz FROM binned
  UNION ALL SELECT b, w, p2vx, p2vy, p2vz FROM binned
)
SELECT b AS step, b * any_value(w) AS step_end, count(*) AS n_readings,
       (var_pop(vx) + var_pop(vy) + var_pop(vz)) / 3 AS temperature
FROM readings WHERE isfinite(vx) AND isfinite(vy) AND isfinite(vz) GROUP BY b
"""

COLLISION_DENSITY = BASE + f"""
SELECT floor((p1x + p2x) / 2 / 10) * 10 AS cell_x, floor((p1y + p2y) / 2 / 10) * 10 AS cell_y,
       floor((p1z + p2z) / 2 / 10) * 10 AS cell_z, count(*) AS n_events, count(*) FILTER (WHERE is_overlap) AS n_overlapping
FROM valid WHERE {" AND ".join(f"isfinite(p{n}{c})" for n in (1, 2) for c in "xyz")} GROUP BY 1, 2, 3
"""

# Each particle's places, and the first of them at each time.
_PLACES = """
, places AS (
  SELECT p1 AS particle, "time", p1x AS x, p1y AS y, p1z AS z, path, line_no, 1 AS side FROM valid
  WHERE isfinite(p1x) AND isfinite(p1y) AND isfinite(p1z)
  UNION ALL SELECT p2, "time", p2x, p2y, p2z, path, line_no, 2 FROM valid
  WHERE isfinite(p2x) AND isfinite(p2y) AND isfinite(p2z)
), track AS (
  SELECT particle, "time", x, y, z, lag("time") OVER w AS t0, lag(x) OVER w AS x0, lag(y) OVER w AS y0, lag(z) OVER w AS z0,
         row_number() OVER w - 2 AS flight_index
  FROM (SELECT DISTINCT ON (particle, "time") * FROM places ORDER BY particle, "time", path, line_no, side)
  WINDOW w AS (PARTITION BY particle ORDER BY "time")
)
"""

PARTICLE_FREE_FLIGHTS = BASE + _PLACES + """
SELECT particle, flight_index, t0 AS start_time, "time" - t0 AS duration,
       sqrt((x - x0) * (x - x0) + (y - y0) * (y - y0) + (z - z0) * (z - z0)) AS distance
FROM track WHERE t0 IS NOT NULL
"""

PARTICLE_SNAPSHOTS = BASE + _PLACES + """
, frames AS (
  SELECT i AS frame, i * latest / 100 AS t FROM range(1, 101) r(i), (SELECT max("time") AS latest FROM valid) WHERE latest > 0
)
SELECT frame, t AS "time", particle, CASE WHEN t = "time" THEN x ELSE x0 + (x - x0) * (t - t0) / ("time" - t0) END AS x,
       CASE WHEN t = "time" THEN y ELSE y0 + (y - y0) * (t - t0) / ("time" - t0) END AS y,
       CASE WHEN t = "time" THEN z ELSE z0 + (z - z0) * (t - t0) / ("time" - t0) END AS z
FROM frames JOIN track ON t <= "time" AND (t > t0 OR (t0 IS NULL AND t = "time"))
"""

MEAN_SQUARED_DISPLACEMENT = BASE + _PLACES + """
, moved AS (
  SELECT p."time" - s."time" AS elapsed, (p.x - s.x) ** 2 + (p.y - s.y) ** 2 + (p.z - s.z) ** 2 AS squared, w
  FROM places p JOIN (SELECT DISTINCT ON (particle) * FROM places ORDER BY particle, "time", path, line_no, side) s
  USING (particle), (SELECT max("time") / 100 AS w FROM valid) WHERE p."time" > s."time" AND w > 0
)
SELECT ceil(elapsed / w)::BIGINT AS lag, ceil(elapsed / w) * any_value(w) AS lag_end, count(*) AS n_displacements,
       avg(squared) AS msd
FROM moved GROUP BY ceil(elapsed / w)
"""

PAIR_GAP_SERIES_BY_REQUEST = BASE + """
SELECT watch_id, CASE WHEN is_overlap THEN 'overlapping' ELSE 'clear' END AS series, event_index, delta_t
FROM gaps JOIN watch USING (p1, p2)
WHERE is_overlap IS NOT NULL AND NOT (drop_last AND event_index = n_in_pair - 2)
"""

RECOVER_DAMAGED_LINES = BASE + f"""
, tolerant AS (
  SELECT path, line_no, list_transform(
    string_split(regexp_replace(line, '[ \\t\\x{{A0}}]+', ' ', 'g'), ' '), lambda t: {_NUM}) AS v
  FROM evl
), meant AS (
  SELECT path, line_no, {_FIELD_LIST} FROM tolerant
)
SELECT m.path, m.line_no, CASE WHEN valid.path IS NULL THEN 'rejected' ELSE 'misread' END AS problem,
       {", ".join(f'm."{f}"' for f in _FIELDS)}
FROM meant m LEFT JOIN valid USING (path, line_no)
WHERE m.p1 IS NOT NULL AND m.p2 IS NOT NULL AND isfinite(m."time")
  AND (valid.path IS NULL OR {" OR ".join(f'm."{f}" IS DISTINCT FROM valid."{f}"' for f in _FIELDS)})
"""

# Statement per analysis name.
BY_NAME = {
    name.lower(): sql
    for name, sql in dict(globals()).items()
    if name.isupper() and not name.startswith("_") and name != "BASE" and isinstance(sql, str)
}
