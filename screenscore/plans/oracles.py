"""Reference SQL (DuckDB dialect) stating what several jobs return.

Tables are registered as views under their own names.  Tests run each
statement and compare it with the Spark job.  The rating parse is restated
from the rules: DuckDB renders a BLOB as text with every non-printable or
non-ASCII byte escaped as ``\\xNN``, which (like U+FFFD) never matches the
ASCII-only field patterns, and a newline byte appears as the literal
``\\x0A``.
"""

# Parsed ratings of the topic: partition, offset, timestamp, date (UTC epoch seconds), film_id, user_id, rate.
RATINGS_CTE = r"""
WITH raw AS (
  SELECT partition, "offset", "timestamp", split_part(CAST(value AS VARCHAR), '\x0A', 1) AS l
  FROM rating_messages
), line AS (
  SELECT partition, "offset", "timestamp",
         string_split(CASE WHEN ends_with(l, '\x0D') THEN left(l, length(l) - 4) ELSE l END, ',') AS f
  FROM raw
), typed AS (
  SELECT partition, "offset", "timestamp",
         CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN epoch(COALESCE(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), try_strptime(f[1], '%Y-%m-%d')))
         END AS secs,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS film_id,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS rate
  FROM line
), ratings AS (
  SELECT partition, "offset", "timestamp", CAST(secs AS BIGINT) AS secs, film_id, user_id, rate FROM typed
), usable AS (
  SELECT *, secs - (secs % 2592000 + 2592000) % 2592000 AS window_start
  FROM ratings WHERE secs IS NOT NULL AND film_id IS NOT NULL
)
"""

# Aggregates per 30-day window and film, titled or not.
WINDOW_FILM_AGGREGATES = RATINGS_CTE + """
SELECT window_start, film_id, CAST(sum(rate) AS BIGINT) AS scores_sum, count(*) AS scores_count,
       count(DISTINCT rate) AS unique_scores_count
FROM usable GROUP BY window_start, film_id
"""

# Each dated rating with its window start and end.
WINDOW_ASSIGNMENT = RATINGS_CTE + """
SELECT partition, "offset", to_timestamp(secs) AS date,
       secs - (secs % 2592000 + 2592000) % 2592000 AS window_start,
       secs - (secs % 2592000 + 2592000) % 2592000 + 2592000 AS window_end
FROM ratings WHERE secs IS NOT NULL
"""

# Ratings per window, film and rate value (null rate is its own bucket).
RATE_HISTOGRAM = RATINGS_CTE + """
SELECT window_start, film_id, rate, count(*) AS ratings FROM usable GROUP BY window_start, film_id, rate
"""

# Share of usable ratings without a rate, per window.
NULL_RATE_SHARE = RATINGS_CTE + """
SELECT window_start, count(*) AS ratings, count(*) FILTER (WHERE rate IS NULL) AS null_rates,
       count(*) FILTER (WHERE rate IS NULL) / count(*) AS share
FROM usable GROUP BY window_start
"""

# Messages per film and integer rate outside 1..5.
OUT_OF_RANGE_RATES = RATINGS_CTE + """
SELECT film_id, rate, count(*) AS ratings FROM ratings
WHERE film_id IS NOT NULL AND rate IS NOT NULL AND rate NOT BETWEEN 1 AND 5
GROUP BY film_id, rate
"""

# (window, user) pairs with at least 50 ratings.
HEAVY_USERS = RATINGS_CTE + """
SELECT window_start, user_id, count(*) AS ratings, count(DISTINCT film_id) AS films
FROM usable WHERE user_id IS NOT NULL GROUP BY window_start, user_id HAVING count(*) >= 50
"""

# Usable ratings per UTC event day.
DAILY_RATING_COUNTS = RATINGS_CTE + """
SELECT CAST(DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER) AS DATE) AS day, count(*) AS ratings,
       count(DISTINCT film_id) AS films, count(DISTINCT user_id) AS users
FROM usable GROUP BY 1
"""

# Ratings and mean in-scale rate per (window, user).
USER_ACTIVITY_PER_WINDOW = RATINGS_CTE + """
SELECT window_start, user_id, count(*) AS ratings, avg(rate) FILTER (WHERE rate BETWEEN 1 AND 5) AS mean_rate
FROM usable WHERE user_id IS NOT NULL GROUP BY window_start, user_id
"""

# Holes in each partition's offset sequence.
PARTITION_OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM rating_messages),
p AS (SELECT topic, partition, "offset",
             lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM o)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""

# Producer retries: key and non-null value equal to the previous present offset's.
DUPLICATE_MESSAGES = """
WITH p AS (
  SELECT partition, "offset", key, value, "timestamp",
         lag("offset") OVER w AS prev_offset, lag(key) OVER w AS prev_key,
         lag(value) OVER w AS prev_value, lag("timestamp") OVER w AS prev_ts
  FROM rating_messages WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset"))
SELECT partition, "offset", prev_offset AS original_offset,
       CAST(floor((epoch_us("timestamp") - epoch_us(prev_ts)) / 1000) AS BIGINT) AS delay_ms
FROM p WHERE prev_offset IS NOT NULL AND value IS NOT NULL AND value = prev_value
  AND key IS NOT DISTINCT FROM prev_key
"""

# Messages, bytes, null values and offset range per partition and broker minute.
PARTITION_THROUGHPUT = """
SELECT partition, to_timestamp(CAST(floor(epoch("timestamp") / 60) AS BIGINT) * 60) AS minute,
       count(*) AS messages, CAST(sum(COALESCE(octet_length(value), 0)) AS BIGINT) AS payload_bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM rating_messages GROUP BY 1, 2
"""

# The stored table read back with film_id as int and measures as bigint.
STORED_SCORES_SCAN = """
SELECT window_start, CAST(film_id AS INTEGER) AS film_id, title, CAST(scores_sum AS BIGINT) AS scores_sum,
       CAST(scores_count AS BIGINT) AS scores_count, CAST(unique_scores_count AS BIGINT) AS unique_scores_count
FROM stored_scores
"""

# Every stored row, oldest window first, numbered.
SCORE_HISTORY = """
SELECT row_number() OVER (ORDER BY window_start, CAST(film_id AS BIGINT), film_id) AS seq,
       window_start, film_id, title, scores_sum, scores_count, unique_scores_count
FROM stored_scores
"""

# Latest revision of each key of the changelog.
CHANGELOG_COMPACTION = """
SELECT batch_id AS last_batch_id, window_start, film_id, title, scores_sum, scores_count, unique_scores_count
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, film_id ORDER BY batch_id DESC) AS rn
      FROM score_changelog) WHERE rn = 1
"""

# Batches in which some key occurs more than once.
CHANGELOG_REPLAYS = """
WITH k AS (SELECT batch_id, window_start, film_id, count(*) AS n FROM score_changelog GROUP BY ALL),
b AS (SELECT batch_id, max(n) AS copies, CAST(sum(n) AS BIGINT) AS "rows" FROM k GROUP BY batch_id
      HAVING max(n) > 1),
d AS (SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM score_changelog) GROUP BY batch_id)
SELECT b.batch_id, copies, "rows", distinct_rows FROM b JOIN d USING (batch_id)
"""

# Distinct changelog rows that break a stored-table constraint, with the first reason.
SCORE_REJECTS = """
WITH c AS (SELECT DISTINCT * FROM score_changelog),
r AS (SELECT *, CASE
        WHEN title IS NULL THEN 'title_missing'
        WHEN length(title) > 128 THEN 'title_too_long'
        WHEN scores_sum IS NULL OR scores_count IS NULL OR unique_scores_count IS NULL THEN 'measure_missing'
        WHEN scores_sum NOT BETWEEN -2147483648 AND 2147483647 OR scores_count NOT BETWEEN -2147483648 AND 2147483647
          OR unique_scores_count NOT BETWEEN -2147483648 AND 2147483647 THEN 'measure_range' END AS reason FROM c)
SELECT batch_id, reason, window_start, film_id, title, scores_sum, scores_count, unique_scores_count
FROM r WHERE reason IS NOT NULL
"""

# Report line of every stored row.
REPORT_LINES = """
WITH d AS (SELECT *, DATE '1970-01-01' + CAST(floor(window_start / 86400) AS INTEGER) AS s FROM stored_scores)
SELECT window_start, film_id, strftime(s, '%Y-%m-%d') AS start_label, strftime(s + 30, '%Y-%m-%d') AS end_label,
       strftime(s, '%Y-%m-%d') || ' - ' || strftime(s + 30, '%Y-%m-%d') || ' ' || chr(9) || ' ' || title || '('
       || film_id || ')' || ' ' || chr(9) || ' ' || scores_sum || ' ' || chr(9) || ' ' || scores_count || ' '
       || chr(9) || ' ' || unique_scores_count AS line
FROM d
"""

# The 60 newest stored rows as report lines.
LATEST_SCORES_REPORT = """
WITH d AS (SELECT *, DATE '1970-01-01' + CAST(floor(window_start / 86400) AS INTEGER) AS s FROM stored_scores),
t AS (SELECT * FROM d ORDER BY window_start DESC, CAST(film_id AS BIGINT) LIMIT 60)
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, CAST(film_id AS BIGINT)) AS INTEGER) AS rank,
       window_start, film_id,
       strftime(s, '%Y-%m-%d') || ' - ' || strftime(s + 30, '%Y-%m-%d') || ' ' || chr(9) || ' ' || title || '('
       || film_id || ')' || ' ' || chr(9) || ' ' || scores_sum || ' ' || chr(9) || ' ' || scores_count || ' '
       || chr(9) || ' ' || unique_scores_count AS line
FROM t
"""


# Title file rules: Latin-1 text rebuilt from DuckDB's \xNN escapes, one CR removed, split at the
# first two commas, CSV quotes removed, one row per id (smallest title, non-null first, then line).
TITLE_CTES = r"""
title_raw AS (
  SELECT line_no, string_split(CAST(line AS VARCHAR), '\x') AS parts FROM title_lines
), title_text AS (
  SELECT line_no, parts[1] || array_to_string(list_transform(parts[2:],
           lambda p: chr(CAST(('0x' || p[1:2]) AS INTEGER)) || p[3:]), '') AS t0
  FROM title_raw
), title_line AS (
  SELECT line_no, CASE WHEN ends_with(t0, chr(13)) THEN left(t0, length(t0) - 1) ELSE t0 END AS t FROM title_text
), title_cut AS (
  SELECT line_no, t, strpos(t, ',') AS p1 FROM title_line
), title_fields AS (
  SELECT line_no,
         CASE WHEN p1 = 0 THEN t ELSE left(t, p1 - 1) END AS raw_id,
         CASE WHEN p1 = 0 THEN NULL ELSE substr(t, p1 + 1) END AS rest
  FROM title_cut
), title_parts AS (
  SELECT line_no, raw_id,
         CASE WHEN rest IS NULL THEN NULL WHEN strpos(rest, ',') = 0 THEN rest
              ELSE left(rest, strpos(rest, ',') - 1) END AS raw_year,
         CASE WHEN rest IS NULL OR strpos(rest, ',') = 0 THEN NULL ELSE substr(rest, strpos(rest, ',') + 1) END AS raw_title
  FROM title_fields
), title_typed AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(raw_id, '[0-9]+') THEN TRY_CAST(raw_id AS INTEGER) END AS film_id,
         CASE WHEN regexp_full_match(raw_year, '[0-9]+') THEN TRY_CAST(raw_year AS INTEGER) END AS release_year,
         NULLIF(CASE WHEN length(raw_title) >= 2 AND starts_with(raw_title, '"') AND ends_with(raw_title, '"')
                     THEN replace(substr(raw_title, 2, length(raw_title) - 2), '""', '"') ELSE raw_title END, '') AS title
  FROM title_parts
), titles AS (
  SELECT film_id, release_year, title FROM (
    SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY title IS NULL, title, line_no) AS rn
    FROM title_typed WHERE film_id IS NOT NULL) WHERE rn = 1
)
"""

# One typed title row per film id.
LOAD_TITLES = "WITH " + TITLE_CTES + "SELECT film_id, release_year, title FROM titles"

# Films whose title the result table refuses.
TITLE_REJECTS = "WITH " + TITLE_CTES + """
SELECT film_id, CASE WHEN title IS NULL THEN 'missing' ELSE 'too_long' END AS reason,
       CAST(length(title) AS INTEGER) AS length
FROM titles WHERE title IS NULL OR length(title) > 128
"""

# Window scores of titled films (the flagship result).
WINDOW_SCORES = RATINGS_CTE + ", " + TITLE_CTES + """
SELECT window_start, u.film_id, t.title, CAST(sum(rate) AS BIGINT) AS scores_sum, count(*) AS scores_count,
       count(DISTINCT rate) AS unique_scores_count
FROM usable u JOIN titles t ON u.film_id = t.film_id GROUP BY window_start, u.film_id, t.title
"""

_SCORES = RATINGS_CTE + ", " + TITLE_CTES + """, scores AS (
  SELECT window_start, u.film_id, t.title, CAST(sum(rate) AS BIGINT) AS scores_sum, count(*) AS scores_count,
         count(DISTINCT rate) AS unique_scores_count
  FROM usable u JOIN titles t ON u.film_id = t.film_id GROUP BY window_start, u.film_id, t.title
)
"""

# Aggregates the inner title join drops.
ORPHAN_FILM_SCORES = RATINGS_CTE + ", " + TITLE_CTES + """
SELECT window_start, film_id, CAST(sum(rate) AS BIGINT) AS scores_sum, count(*) AS scores_count,
       count(DISTINCT rate) AS unique_scores_count
FROM usable WHERE film_id NOT IN (SELECT film_id FROM titles) GROUP BY window_start, film_id
"""

# The 60 newest result rows.
LATEST_WINDOW_SCORES = _SCORES + """
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, film_id) AS INTEGER) AS rank, *
FROM (SELECT * FROM scores ORDER BY window_start DESC, film_id LIMIT 60)
"""

# Ten most-rated titled films per window.
TOP_FILMS_PER_WINDOW = _SCORES + """
SELECT window_start, CAST(rank AS INTEGER) AS rank, film_id, title, scores_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY scores_count DESC, film_id) AS rank FROM scores)
WHERE rank <= 10
"""

# Totals per window.
WINDOW_TOTALS = _SCORES + """
SELECT window_start, count(*) AS films, CAST(sum(scores_count) AS BIGINT) AS ratings,
       CAST(sum(scores_sum) AS BIGINT) AS rate_sum, max(scores_count) AS max_film_count
FROM scores GROUP BY window_start
"""

# Exact users per titled film and window.
DISTINCT_USERS_EXACT = RATINGS_CTE + ", " + TITLE_CTES + """
SELECT window_start, film_id, count(DISTINCT user_id) AS users, count(*) AS ratings
FROM usable WHERE film_id IN (SELECT film_id FROM titles) GROUP BY window_start, film_id
"""

# Titled films without any usable rating.
UNRATED_FILMS = RATINGS_CTE + ", " + TITLE_CTES + """
SELECT film_id, release_year, title FROM titles WHERE film_id NOT IN (SELECT film_id FROM usable)
"""

# First and last dates and lifetime counts of titled films.
FILM_RATING_SPAN = RATINGS_CTE + ", " + TITLE_CTES + """
SELECT u.film_id, t.title, to_timestamp(min(secs)) AS first_date, to_timestamp(max(secs)) AS last_date,
       count(*) AS ratings, CAST(sum(rate) AS BIGINT) AS rate_sum
FROM usable u JOIN titles t ON u.film_id = t.film_id GROUP BY u.film_id, t.title
"""

# Window scores with 7-day windows: the flagship statement with the window length 604800 s.
WINDOW_SCORES_DAYS = WINDOW_SCORES.replace("2592000", "604800")

# Parsed ratings of both sources, archive lines cleaned exactly as payloads.
BOTH_SOURCES_CTE = RATINGS_CTE + r""", arch_line AS (
  SELECT split_part(line, chr(10), 1) AS l FROM rating_lines
), arch_fields AS (
  SELECT string_split(CASE WHEN ends_with(l, chr(13)) THEN left(l, length(l) - 1) ELSE l END, ',') AS f
  FROM arch_line
), arch_typed AS (
  SELECT CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              THEN CAST(epoch(COALESCE(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), try_strptime(f[1], '%Y-%m-%d')))
                   AS BIGINT) END AS secs,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS film_id,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS rate
  FROM arch_fields
), arch_usable AS (
  SELECT secs - (secs % 2592000 + 2592000) % 2592000 AS window_start, film_id, rate
  FROM arch_typed WHERE secs IS NOT NULL AND film_id IS NOT NULL
), """ + TITLE_CTES

# Archive backfill: titled window scores of the archive that the stored table accepts.
ARCHIVE_SCORES_BACKFILL = BOTH_SOURCES_CTE + """
SELECT * FROM (
  SELECT window_start, a.film_id, t.title, CAST(sum(rate) AS BIGINT) AS scores_sum, count(*) AS scores_count,
         count(DISTINCT rate) AS unique_scores_count
  FROM arch_usable a JOIN titles t ON a.film_id = t.film_id GROUP BY window_start, a.film_id, t.title)
WHERE title IS NOT NULL AND length(title) <= 128 AND scores_sum BETWEEN -2147483648 AND 2147483647
  AND scores_count <= 2147483647
"""

# Window scores over the archive and the topic together.
COMBINED_SOURCE_SCORES = BOTH_SOURCES_CTE + """
SELECT window_start, b.film_id, t.title, CAST(sum(rate) AS BIGINT) AS scores_sum, count(*) AS scores_count,
       count(DISTINCT rate) AS unique_scores_count
FROM (SELECT window_start, film_id, rate FROM usable UNION ALL SELECT window_start, film_id, rate FROM arch_usable) b
JOIN titles t ON b.film_id = t.film_id GROUP BY window_start, b.film_id, t.title
"""

# Every message typed as a rating.
PARSE_RATING_MESSAGES = RATINGS_CTE + """
SELECT partition, "offset", to_timestamp(secs) AS date, film_id, user_id, rate FROM ratings
"""

# Mean in-scale rate per titled film and window.
FILM_MEAN_RATING = RATINGS_CTE + ", " + TITLE_CTES + """
SELECT window_start, film_id, count(*) AS rated, avg(rate) AS mean_rate
FROM usable WHERE rate BETWEEN 1 AND 5 AND film_id IN (SELECT film_id FROM titles)
GROUP BY window_start, film_id
"""

# Usable ratings of films without a title row.
ORPHAN_FILM_RATINGS = RATINGS_CTE + ", " + TITLE_CTES + """
SELECT film_id, count(*) AS ratings, to_timestamp(min(secs)) AS first_date, to_timestamp(max(secs)) AS last_date
FROM usable WHERE film_id NOT IN (SELECT film_id FROM titles) GROUP BY film_id
"""

# Ratings per release year and window.
RELEASE_YEAR_SCORES = RATINGS_CTE + ", " + TITLE_CTES + """
SELECT window_start, t.release_year, count(*) AS ratings, CAST(sum(rate) AS BIGINT) AS rate_sum,
       count(DISTINCT u.film_id) AS films
FROM usable u JOIN titles t ON u.film_id = t.film_id GROUP BY window_start, t.release_year
"""

# Running count and rate sum per film across its windows.
FILM_CUMULATIVE_SCORES = _SCORES + """
SELECT window_start, film_id,
       CAST(sum(scores_count) OVER w AS BIGINT) AS cum_count, CAST(sum(scores_sum) OVER w AS BIGINT) AS cum_sum
FROM scores WINDOW w AS (PARTITION BY film_id ORDER BY window_start
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Growth against the window one length earlier.
TRENDING_FILMS = _SCORES + """
SELECT s.window_start, s.film_id, s.scores_count, COALESCE(p.scores_count, 0) AS prev_count,
       s.scores_count - COALESCE(p.scores_count, 0) AS growth
FROM scores s LEFT JOIN scores p ON p.film_id = s.film_id AND p.window_start = s.window_start - 2592000
WHERE s.scores_count - COALESCE(p.scores_count, 0) > 0 AND s.scores_count >= 20
"""

# Mean of rate minus film mean per user with at least five in-scale ratings.
USER_RATING_BIAS = RATINGS_CTE + """, scale AS (
  SELECT user_id, film_id, rate FROM usable WHERE user_id IS NOT NULL AND rate BETWEEN 1 AND 5
), film_mean AS (SELECT film_id, avg(rate) AS m FROM scale GROUP BY film_id)
SELECT user_id, count(*) AS ratings, avg(rate - m) AS bias
FROM scale JOIN film_mean USING (film_id) GROUP BY user_id HAVING count(*) >= 5
"""

# Error per window of film mean + user mean - overall mean, all taken over earlier windows.
RATING_BACKTEST = RATINGS_CTE + """, scale AS (
  SELECT CAST(floor(secs / 2592000) AS BIGINT) * 2592000 AS window_start, film_id, user_id, rate
  FROM usable WHERE user_id IS NOT NULL AND rate BETWEEN 1 AND 5
), windows AS (SELECT DISTINCT window_start AS w FROM scale),
overall AS (SELECT w, avg(rate) AS a FROM windows JOIN scale ON window_start < w GROUP BY w),
film AS (SELECT w, film_id, avg(rate) AS f FROM windows JOIN scale ON window_start < w GROUP BY w, film_id),
person AS (SELECT w, user_id, avg(rate) AS u FROM windows JOIN scale ON window_start < w GROUP BY w, user_id)
SELECT window_start, count(*) AS ratings, sqrt(avg((rate - (coalesce(f, a) + coalesce(u, a) - a)) ** 2)) AS rmse,
       sqrt(avg((rate - a) ** 2)) AS mean_rmse
FROM scale JOIN overall ON overall.w = window_start
LEFT JOIN film ON film.w = window_start AND film.film_id = scale.film_id
LEFT JOIN person ON person.w = window_start AND person.user_id = scale.user_id
GROUP BY window_start
"""

# Latest rating of each user and film.
LATEST_USER_FILM_RATING = RATINGS_CTE + """
SELECT user_id, film_id, to_timestamp(secs) AS date, rate, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                               ORDER BY secs DESC, "timestamp" DESC, partition DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, film_id) AS versions
  FROM usable WHERE user_id IS NOT NULL) WHERE rn = 1
"""

# The twenty films with most usable ratings and their share.
FILM_RATING_SHARE = RATINGS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, film_id) AS INTEGER) AS rank, film_id, ratings,
       ratings / (SELECT count(*) FROM usable) AS share
FROM (SELECT film_id, count(*) AS ratings FROM usable GROUP BY film_id ORDER BY ratings DESC, film_id LIMIT 20)
"""

# Scores of a job subscribed at the broker-time midpoint, starting at the latest offsets then.
SCORES_SINCE_START = RATINGS_CTE + ", " + TITLE_CTES + """, mid AS (
  SELECT min(epoch_us("timestamp")) + max(epoch_us("timestamp")) AS m2 FROM rating_messages
), starts AS (
  SELECT topic, partition, max("offset") AS s FROM rating_messages, mid
  WHERE epoch_us("timestamp") * 2 < m2 GROUP BY topic, partition
), seen AS (
  SELECT r.partition, r."offset" FROM rating_messages r LEFT JOIN starts s USING (topic, partition)
  WHERE s.s IS NULL OR r."offset" > s.s
)
SELECT window_start, u.film_id, t.title, CAST(sum(rate) AS BIGINT) AS scores_sum, count(*) AS scores_count,
       count(DISTINCT rate) AS unique_scores_count
FROM usable u JOIN seen USING (partition, "offset") JOIN titles t ON u.film_id = t.film_id
GROUP BY window_start, u.film_id, t.title
"""

# Scores over 30-day windows starting every 7 days: each rating joins every window holding it.
SLIDING_WINDOW_SCORES = RATINGS_CTE + ", " + TITLE_CTES + """, placed AS (
  SELECT film_id, rate, secs, secs - (secs % 604800 + 604800) % 604800 AS last_start FROM usable
), expanded AS (
  SELECT film_id, rate, w AS window_start
  FROM placed, unnest(range(last_start - 4 * 604800, last_start + 1, 604800)) AS t(w)
  WHERE w > secs - 2592000
)
SELECT window_start, e.film_id, t.title, CAST(sum(rate) AS BIGINT) AS scores_sum, count(*) AS scores_count,
       count(DISTINCT rate) AS unique_scores_count
FROM expanded e JOIN titles t ON e.film_id = t.film_id GROUP BY window_start, e.film_id, t.title
"""

# Sessions of each user's ratings split by gaps of more than 3 days (gaps and islands).
USER_RATING_SESSIONS = RATINGS_CTE + """, u AS (
  SELECT user_id, film_id, secs FROM usable WHERE user_id IS NOT NULL
), o AS (
  SELECT *, CASE WHEN lag(secs) OVER w IS NULL OR secs - lag(secs) OVER w > 259200 THEN 1 ELSE 0 END AS opens
  FROM u WINDOW w AS (PARTITION BY user_id ORDER BY secs)
), s AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY secs ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS sid
  FROM o
)
SELECT user_id, to_timestamp(min(secs)) AS session_start, to_timestamp(max(secs) + 259200) AS session_end,
       count(*) AS ratings, count(DISTINCT film_id) AS films
FROM s GROUP BY user_id, sid
"""
