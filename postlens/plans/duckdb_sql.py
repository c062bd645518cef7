"""DuckDB statements of what the jobs return, used by the tests to check them.

Each constant states what one job returns, written independently of the
Spark code: JSON acceptance is decided by DuckDB's own validator on the
shortest prefix of the message that is a complete object, and tokens and
words use DuckDB's regular expressions. The tables are expected as views
named after them (raw_messages, post_archive, subscriptions).
"""

from __future__ import annotations


def _txt(path: str) -> str:
    """A JSON value as a string leaf reads it: strings unquoted, others as JSON text."""
    t = f"json_type(obj, '{path}')"
    return (
        f"(CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL "
        f"WHEN {t} = 'VARCHAR' THEN json_extract_string(obj, '{path}') "
        f"WHEN {t} = 'DOUBLE' THEN regexp_replace(regexp_replace(CAST(CAST(json_extract(obj, '{path}') AS DOUBLE) AS VARCHAR), "
        r"'^(-?[0-9]+)e', '\1.0e'), 'e\+?', 'E') "
        f"ELSE CAST(json_extract(obj, '{path}') AS VARCHAR) END)"
    )


def _whole(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"


def _tokens(text: str) -> str:
    return (
        f"(CASE WHEN {text} = '' THEN [''] ELSE list_concat("
        f"CASE WHEN regexp_matches({text}, '^{_WS}+{_NWS}') THEN [''] ELSE [] END, "
        f"regexp_extract_all({text}, '{_NWS}+')) END)"
    )


def _match_words(text: str) -> str:
    return rf"list_distinct(list_transform(regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}_]+'), lambda w: lower(w)))"


def _utf16_len(word: str) -> str:
    return rf"length(regexp_replace({word}, '[\x{{10000}}-\x{{10FFFF}}]', 'xx', 'g'))"


# Accepted feed messages and their default post columns.
FEED_POSTS_CTE = f"""
_cut AS (
  SELECT feed_partition, feed_offset, arrival_ts, value, string_split(value, '}}') AS parts
  FROM raw_messages
), _obj AS (
  SELECT feed_partition, feed_offset, arrival_ts, value,
         CASE WHEN regexp_matches(value, '^[ \\t\\n\\r]*\\{{') THEN
           list_filter(list_transform(range(1, len(parts)), lambda i: array_to_string(parts[1:i], '}}') || '}}'),
                       lambda p: json_valid(p))[1]
         END AS obj
  FROM _cut
), _checked AS (
  SELECT *, obj IS NOT NULL AND coalesce(json_type(obj, '$.user') IN ('OBJECT', 'NULL'), true) AS accepted
  FROM _obj
), posts AS (
  SELECT feed_partition, feed_offset, arrival_ts, obj,
         {_txt('$.id')} AS id,
         {_txt('$.text')} AS text,
         {_txt('$.user.id')} AS user_id,
         CASE WHEN coalesce(json_type(obj, '$.user'), 'NULL') = 'NULL' THEN 'unknown' ELSE {_txt('$.user.lang')} END AS lang,
         CASE WHEN regexp_full_match({_txt('$.timestamp_ms')}, '[0-9]+') THEN TRY_CAST({_txt('$.timestamp_ms')} AS BIGINT) END AS ts,
         epoch_us(arrival_ts) // 1000 AS arrival_ms
  FROM _checked WHERE accepted
), english AS (
  SELECT *, {_tokens('text')} AS tokens FROM posts WHERE lang = 'en' AND text IS NOT NULL
)"""


def _with(body: str, extra: str = "") -> str:
    return f"WITH {FEED_POSTS_CTE}{extra}\n{body}"


PARSE_POSTS_SQL = _with("SELECT feed_partition, feed_offset, id, text, user_id, lang, ts FROM posts")
AUTHOR_LANGUAGE_SQL = _with("SELECT feed_partition, feed_offset, lang FROM posts")
ENGLISH_POSTS_SQL = _with("SELECT feed_partition, feed_offset, id, ts, text FROM english")
SPLIT_WORDS_SQL = _with(
    "SELECT feed_partition, feed_offset, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS word FROM english"
)
WORDS_PER_POST_SQL = _with("SELECT feed_partition, feed_offset, id, CAST(len(tokens) AS INTEGER) AS n_words FROM english")
FOLLOW_AUTHORS_SQL = _with(
    f"SELECT feed_partition, feed_offset, id, user_id, text FROM posts WHERE {_whole('user_id')} IN (1234, 566788)"
)
_TRACK_DEFAULT = f"(text IS NOT NULL AND (list_contains({_match_words('text')}, 'twitter') OR list_contains({_match_words('text')}, 'api')))"
TRACK_TERMS_SQL = _with(f"SELECT feed_partition, feed_offset, id, user_id, text FROM posts WHERE {_TRACK_DEFAULT}")
SUBSCRIPTION_FEED_SQL = _with(
    f"SELECT feed_partition, feed_offset, id, user_id, text FROM posts WHERE {_whole('user_id')} IN (1234, 566788) OR {_TRACK_DEFAULT}"
)

_SUB_MATCH = f""", _pw AS (
  SELECT *, {_match_words('text')} AS words, {_whole('user_id')} AS author_id FROM posts
), _terms AS (
  SELECT sub_id, term, {_match_words('term')} AS tw
  FROM (SELECT DISTINCT sub_id, unnest(track) AS term FROM subscriptions) WHERE term IS NOT NULL
), _matches AS (
  SELECT s.sub_id, p.feed_partition, p.feed_offset, p.id, p.user_id, p.ts,
         coalesce(list_contains(s.follow, p.author_id), false) AS by_author,
         EXISTS (SELECT 1 FROM _terms t WHERE t.sub_id = s.sub_id AND len(t.tw) > 0 AND p.text IS NOT NULL
                 AND list_has_all(p.words, t.tw)) AS by_term
  FROM _pw p CROSS JOIN subscriptions s
)"""
SUBSCRIPTION_FILTER_SQL = _with(
    "SELECT sub_id, feed_partition, feed_offset, id, user_id FROM _matches WHERE by_author OR by_term", _SUB_MATCH
)
SUBSCRIPTION_VOLUME_SQL = _with(
    """SELECT sub_id, ts // 3600000 * 3600000 AS hour_start, count(*) AS n_matched,
       count(*) FILTER (WHERE by_author) AS n_by_author, count(*) FILTER (WHERE by_term) AS n_by_term
FROM _matches WHERE (by_author OR by_term) AND ts IS NOT NULL GROUP BY 1, 2""",
    _SUB_MATCH,
)
TERM_VOLUME_SQL = _with(
    """SELECT t.sub_id, t.term, p.ts // 3600000 * 3600000 AS hour_start, count(*) AS n
FROM _pw p JOIN _terms t ON len(t.tw) > 0 AND p.text IS NOT NULL AND list_has_all(p.words, t.tw)
WHERE p.ts IS NOT NULL GROUP BY 1, 2, 3""",
    _SUB_MATCH,
)

LANGUAGE_COUNTS_SQL = _with(
    "SELECT ts // 10000 * 10000 AS window_start, lang, count(*) AS n FROM posts WHERE ts IS NOT NULL GROUP BY 1, 2"
)
COMMON_LANGUAGES_SQL = _with(
    "SELECT ts // 10000 * 10000 AS window_start, lang, count(*) AS n FROM posts WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 20"
)
_WORDS = """, _words AS (SELECT ts, unnest(tokens) AS word FROM english WHERE ts IS NOT NULL)"""
WORD_COUNTS_SQL = _with("SELECT ts // 30000 * 30000 AS window_start, word, count(*) AS n FROM _words GROUP BY 1, 2", _WORDS)
COMMON_WORDS_SQL = _with(
    f"SELECT ts // 30000 * 30000 AS window_start, word, count(*) AS n FROM _words WHERE {_utf16_len('word')} >= 5 GROUP BY 1, 2 HAVING count(*) > 10",
    _WORDS,
)
AVERAGE_WORDS_SQL = _with(
    """SELECT ts // 2000 * 2000 AS window_start, CAST(sum(len(tokens)) AS BIGINT) AS total_words, count(*) AS n_posts,
       CAST(sum(len(tokens)) AS DOUBLE) / count(*) AS avg_words
FROM english WHERE ts IS NOT NULL GROUP BY 1"""
)
AVERAGE_WORDS_FILLED_SQL = _with(
    """SELECT g.window_start, coalesce(a.total_words, 0) AS total_words, coalesce(a.n_posts, 0) AS n_posts,
       CAST(a.total_words AS DOUBLE) / a.n_posts AS avg_words
FROM (SELECT unnest(generate_series(min(ts) // 2000 * 2000, max(ts) // 2000 * 2000, 2000)) AS window_start
      FROM english WHERE ts IS NOT NULL) g
LEFT JOIN (SELECT ts // 2000 * 2000 AS window_start, CAST(sum(len(tokens)) AS BIGINT) AS total_words, count(*) AS n_posts
           FROM english WHERE ts IS NOT NULL GROUP BY 1) a USING (window_start)"""
)
MESSAGE_COUNTS_SQL = _with(
    """SELECT g.interval_start, coalesce(c.n, 0) AS n
FROM (SELECT unnest(generate_series(min(arrival_ms) // 2000 * 2000, max(arrival_ms) // 2000 * 2000, 2000)) AS interval_start FROM posts) g
LEFT JOIN (SELECT arrival_ms // 2000 * 2000 AS interval_start, count(*) AS n FROM posts GROUP BY 1) c USING (interval_start)"""
)
SLIDING_LANGUAGE_COUNTS_SQL = _with(
    """SELECT window_start, lang, count(*) AS n FROM (
  SELECT lang, unnest(generate_series(ts // 10000 * 10000 - 50000, ts // 10000 * 10000, 10000)) AS window_start
  FROM posts WHERE ts IS NOT NULL) GROUP BY 1, 2"""
)
LANGUAGE_SHARE_SQL = _with(
    """SELECT hour_start, lang, n, sum(n) OVER (PARTITION BY hour_start) AS hour_total,
       n / sum(n) OVER (PARTITION BY hour_start) AS share
FROM (SELECT ts // 3600000 * 3600000 AS hour_start, lang, count(*) AS n FROM posts WHERE ts IS NOT NULL GROUP BY 1, 2)"""
)
TOP_WORDS_PER_WINDOW_SQL = _with(
    f"""SELECT window_start, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rank FROM (
    SELECT ts // 30000 * 30000 AS window_start, word, count(*) AS n FROM _words WHERE {_utf16_len('word')} >= 5 GROUP BY 1, 2))
WHERE rank <= 10""",
    _WORDS,
)
HASHTAG_COUNTS_SQL = _with(
    """SELECT ts // 3600000 * 3600000 AS hour_start, tag, count(*) AS n_posts FROM (
  SELECT ts, unnest(list_distinct(list_transform(json_extract_string(obj, '$.entities.hashtags[*].text'), lambda t: lower(t)))) AS tag
  FROM posts WHERE ts IS NOT NULL) WHERE tag IS NOT NULL GROUP BY 1, 2"""
)
WORDS_PER_POST_HISTOGRAM_SQL = _with(
    "SELECT CAST(len(tokens) AS INTEGER) AS n_words, count(*) AS n_posts FROM english GROUP BY 1"
)
AUTHOR_SESSIONS_SQL = _with(
    f"""SELECT author_id, min(ts) AS session_start, max(ts) AS session_last, CAST(sum(w) AS BIGINT) AS n_posts FROM (
  SELECT *, sum(st) OVER (PARTITION BY author_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM (
    SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY author_id ORDER BY ts) IS NULL
                     OR ts - lag(ts) OVER (PARTITION BY author_id ORDER BY ts) >= 300000 THEN 1 ELSE 0 END AS st
    FROM (SELECT {_whole('user_id')} AS author_id, ts, count(*) AS w FROM posts
          WHERE ts IS NOT NULL AND {_whole('user_id')} IS NOT NULL GROUP BY 1, 2)))
GROUP BY author_id, sid"""
)
MENTION_COUNTS_SQL = _with(
    f"""SELECT author_id, count(*) AS n_messages, count(DISTINCT user_id) AS n_authors FROM (
  SELECT feed_partition, feed_offset, user_id, unnest(list_distinct(list_filter(
           list_transform(json_extract_string(obj, '$.entities.user_mentions[*].id'), lambda x: {_whole('x')}),
           lambda y: y IS NOT NULL))) AS author_id
  FROM posts) GROUP BY 1"""
)
REPOST_LEADERS_SQL = _with(
    f"""SELECT hour_start, CAST(rank AS INTEGER) AS rank, original_id, original_author_id, n_reposts FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY n_reposts DESC, original_id) AS rank FROM (
    SELECT ts // 3600000 * 3600000 AS hour_start, {_txt('$.retweeted_status.id_str')} AS original_id,
           max({_whole(_txt('$.retweeted_status.user.id'))}) AS original_author_id, count(*) AS n_reposts
    FROM posts WHERE ts IS NOT NULL AND {_txt('$.retweeted_status.id_str')} IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""
)
REPLY_COUNTS_SQL = _with(
    f"""SELECT {_txt('$.in_reply_to_status_id_str')} AS post_id,
       min({_whole(_txt('$.in_reply_to_user_id'))}) AS replied_author_id, count(DISTINCT id) AS n_replies
FROM posts WHERE {_txt('$.in_reply_to_status_id_str')} IS NOT NULL GROUP BY 1"""
)
AUTHOR_LANGUAGE_CHANGES_SQL = _with(
    f"""SELECT author_id, ts, prev AS old_lang, lang AS new_lang FROM (
  SELECT author_id, ts, lang,
         lag(lang) OVER w AS prev, row_number() OVER w AS rn
  FROM (SELECT {_whole('user_id')} AS author_id, ts, arrival_ts, feed_partition, feed_offset, {_txt('$.user.lang')} AS lang
        FROM posts WHERE ts IS NOT NULL AND json_type(obj, '$.user') = 'OBJECT' AND {_whole('user_id')} IS NOT NULL)
  WINDOW w AS (PARTITION BY author_id ORDER BY ts, arrival_ts, feed_partition, feed_offset))
WHERE rn > 1 AND prev IS DISTINCT FROM lang"""
)
POST_LENGTH_STATS_SQL = _with(
    f"""SELECT lang, count(*) AS n_posts, avg(length(text)) AS avg_chars, CAST(max(length(text)) AS INTEGER) AS max_chars,
       avg(len({_tokens('text')})) AS avg_words
FROM posts WHERE text IS NOT NULL GROUP BY 1"""
)
LANGUAGE_AGREEMENT_SQL = _with(
    f"""SELECT lang AS author_lang, {_txt('$.lang')} AS post_lang, count(*) AS n
FROM posts WHERE list_contains(json_keys(obj), 'lang') GROUP BY 1, 2"""
)
HOURLY_VOLUME_SQL = _with(
    f"""SELECT epoch_us(arrival_ts) // 1000 // 3600000 * 3600000 AS hour_start, count(*) AS n_raw,
       count(*) FILTER (WHERE NOT accepted) AS n_malformed,
       count(*) FILTER (WHERE accepted AND {_txt('$.id')} IS NOT NULL) AS n_posts,
       count(*) FILTER (WHERE accepted AND json_type(obj, '$.delete.status') = 'OBJECT') AS n_deletes,
       count(DISTINCT CASE WHEN accepted THEN {_txt('$.user.id')} END) AS n_authors
FROM _checked GROUP BY 1"""
)
AVERAGE_WORDS_BY_LANGUAGE_SQL = _with(
    f"""SELECT ts // 3600000 * 3600000 AS hour_start, lang, CAST(sum(len({_tokens('text')})) AS BIGINT) AS total_words,
       count(*) AS n_posts, CAST(sum(len({_tokens('text')})) AS DOUBLE) / count(*) AS avg_words
FROM posts WHERE text IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""
)
AUTHOR_ACTIVITY_SQL = _with(
    f"""SELECT {_whole('user_id')} AS author_id, ts // 3600000 * 3600000 AS hour_start, count(*) AS n_posts
FROM posts WHERE ts IS NOT NULL AND {_whole('user_id')} IS NOT NULL GROUP BY 1, 2"""
)
TOP_AUTHORS_SQL = _with(
    f"""SELECT CAST(rank AS INTEGER) AS rank, author_id, n_posts, n_posts / total AS share FROM (
  SELECT author_id, n_posts, sum(n_posts) OVER () AS total,
         row_number() OVER (ORDER BY n_posts DESC, author_id) AS rank
  FROM (SELECT {_whole('user_id')} AS author_id, count(*) AS n_posts FROM posts
        WHERE {_whole('user_id')} IS NOT NULL GROUP BY 1))
WHERE rank <= 20"""
)
LATE_POSTS_SUMMARY_SQL = _with(
    """SELECT arrival_ms // 3600000 * 3600000 AS hour_start, count(*) AS n_messages,
       count(*) FILTER (WHERE arrival_ms - ts > 2000) AS n_late, max(arrival_ms - ts) AS max_lag_ms,
       count(*) FILTER (WHERE arrival_ms - ts > 2000) / count(*) AS late_share
FROM posts WHERE ts IS NOT NULL GROUP BY 1"""
)
POSTS_BEHIND_WATERMARK_SQL = _with(
    """SELECT feed_partition, feed_offset, ts, watermark, watermark - ts AS behind_ms FROM (
  SELECT feed_partition, feed_offset, ts,
         max(ts) OVER (ORDER BY arrival_ts, feed_partition, feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark
  FROM posts WHERE ts IS NOT NULL)
WHERE ts < watermark"""
)
POST_DUMP_SQL = _with(
    "SELECT feed_partition, feed_offset, coalesce(id, 'null') || ' - ' || coalesce(text, 'null') AS line FROM posts"
)

# Reports: lines per window, separators for every covered window.
_SEP = "'" + "-" * 24 + "'"
COMMON_LANGUAGES_REPORT_SQL = _with(
    f"""SELECT window_start, line FROM (
  SELECT ts // 10000 * 10000 AS window_start, coalesce(lang, 'null') || ' : ' || CAST(count(*) AS VARCHAR) AS line
  FROM posts WHERE ts IS NOT NULL GROUP BY ts // 10000 * 10000, lang HAVING count(*) > 20
  UNION ALL
  SELECT unnest(generate_series(min(ts) // 10000 * 10000, max(ts) // 10000 * 10000, 10000)) AS window_start, {_SEP} AS line
  FROM posts WHERE ts IS NOT NULL)"""
)
COMMON_WORDS_REPORT_SQL = _with(
    f"""SELECT window_start, line FROM (
  SELECT ts // 30000 * 30000 AS window_start, word || ' : ' || CAST(count(*) AS VARCHAR) AS line
  FROM _words WHERE {_utf16_len('word')} >= 5 GROUP BY ts // 30000 * 30000, word HAVING count(*) > 10
  UNION ALL
  SELECT unnest(generate_series(min(ts) // 30000 * 30000, max(ts) // 30000 * 30000, 30000)) AS window_start, {_SEP} AS line
  FROM english WHERE ts IS NOT NULL)""",
    _WORDS,
)

# Stream forms on the arrival clock, once all input is read and windows closed.
COMMON_LANGUAGES_STREAM_SQL = _with(
    "SELECT arrival_ms // 10000 * 10000 AS window_start, lang, count(*) AS n FROM posts GROUP BY 1, 2 HAVING count(*) > 20"
)
LANGUAGE_COUNTS_LIVE_SQL = _with(
    "SELECT arrival_ms // 10000 * 10000 AS window_start, lang, count(*) AS n FROM posts GROUP BY 1, 2"
)
COMMON_WORDS_STREAM_SQL = _with(
    f"""SELECT arrival_ms // 30000 * 30000 AS window_start, word, count(*) AS n
FROM (SELECT arrival_ms, unnest(tokens) AS word FROM english) WHERE {_utf16_len('word')} >= 5
GROUP BY 1, 2 HAVING count(*) > 10"""
)
AVERAGE_WORDS_STREAM_SQL = _with(
    """SELECT g.window_start, coalesce(a.total_words, 0) AS total_words, coalesce(a.n_posts, 0) AS n_posts,
       CAST(a.total_words AS DOUBLE) / a.n_posts AS avg_words
FROM (SELECT unnest(generate_series(min(arrival_ms) // 2000 * 2000, max(arrival_ms) // 2000 * 2000, 2000)) AS window_start FROM english) g
LEFT JOIN (SELECT arrival_ms // 2000 * 2000 AS window_start, CAST(sum(len(tokens)) AS BIGINT) AS total_words, count(*) AS n_posts
           FROM english GROUP BY 1) a USING (window_start)"""
)

MESSAGE_COUNTS_STREAM_SQL = MESSAGE_COUNTS_SQL
POST_DUMP_STREAM_SQL = POST_DUMP_SQL

AVERAGE_WORDS_REPORT_SQL = _with(
    f"""SELECT window_start, block, line FROM (
  SELECT ts // 2000 * 2000 AS window_start, 1 AS block, CAST(len(tokens) AS VARCHAR) AS line FROM english WHERE ts IS NOT NULL
  UNION ALL
  SELECT window_start, r.block, r.line FROM (
    SELECT g.window_start, unnest([
             {{'block': 1, 'line': {_SEP}}},
             {{'block': 2, 'line': 'Average: ' || coalesce(CAST(CAST(a.total_words AS DOUBLE) / a.n_posts AS VARCHAR), 'NaN')}},
             {{'block': 2, 'line': {_SEP}}}]) AS r
    FROM (SELECT unnest(generate_series(min(ts) // 2000 * 2000, max(ts) // 2000 * 2000, 2000)) AS window_start
          FROM english WHERE ts IS NOT NULL) g
    LEFT JOIN (SELECT ts // 2000 * 2000 AS window_start, sum(len(tokens)) AS total_words, count(*) AS n_posts
               FROM english WHERE ts IS NOT NULL GROUP BY 1) a USING (window_start)))"""
)

AUTHOR_PROFILE_UPSERT_SQL = _with(
    f"""SELECT author_id, screen_name, name, followers_count, lang, ts AS last_ts, n_posts FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY ts DESC, arrival_ts DESC, feed_partition DESC, feed_offset DESC) AS rn,
         count(*) OVER (PARTITION BY author_id) AS n_posts
  FROM (SELECT {_whole('user_id')} AS author_id, {_txt('$.user.screen_name')} AS screen_name, {_txt('$.user.name')} AS name,
               {_whole(_txt('$.user.followers_count'))} AS followers_count, {_txt('$.user.lang')} AS lang,
               ts, arrival_ts, feed_partition, feed_offset
        FROM posts WHERE json_type(obj, '$.user') = 'OBJECT' AND ts IS NOT NULL AND {_whole('user_id')} IS NOT NULL))
WHERE rn = 1"""
)

# The archive: latest snapshot per id, in the post shape of the feed.
ARCHIVE_POSTS_CTE = """
_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) AS rn FROM post_archive) WHERE rn = 1
), archive_posts AS (
  SELECT id_str AS id, CAST("user".id AS VARCHAR) AS user_id,
         CASE WHEN "user" IS NULL THEN 'unknown' ELSE "user".lang END AS lang, text,
         coalesce(CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+') THEN TRY_CAST(timestamp_ms AS BIGINT) END,
                  epoch_ms(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y'))) AS ts
  FROM _latest
), archive_english AS (
  SELECT *, """ + _tokens("text") + """ AS tokens FROM archive_posts WHERE lang = 'en' AND text IS NOT NULL AND ts IS NOT NULL
)"""


def _arch(body: str) -> str:
    return f"WITH {ARCHIVE_POSTS_CTE}\n{body}"


ARCHIVE_POSTS_SQL = _arch("SELECT id, user_id, lang, text, ts FROM archive_posts")
ARCHIVE_LANGUAGE_COUNTS_SQL = _arch(
    "SELECT ts // 86400000 * 86400000 AS day_start, lang, count(*) AS n FROM archive_posts WHERE ts IS NOT NULL GROUP BY 1, 2"
)
ARCHIVE_COMMON_WORDS_SQL = _arch(
    f"""SELECT ts // 86400000 * 86400000 AS day_start, word, count(*) AS n
FROM (SELECT ts, unnest(tokens) AS word FROM archive_english) WHERE {_utf16_len('word')} >= 5
GROUP BY 1, 2 HAVING count(*) > 10"""
)
ARCHIVE_AVERAGE_WORDS_SQL = _arch(
    """SELECT ts // 86400000 * 86400000 AS day_start, CAST(sum(len(tokens)) AS BIGINT) AS total_words, count(*) AS n_posts,
       CAST(sum(len(tokens)) AS DOUBLE) / count(*) AS avg_words
FROM archive_english GROUP BY 1"""
)
ARCHIVE_HASHTAG_TRENDS_SQL = """
WITH _parsed AS (
  SELECT *, try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS created FROM post_archive
), _latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) AS rn FROM _parsed WHERE created IS NOT NULL)
  WHERE rn = 1
), _tags AS (
  SELECT epoch_ms(created) // 86400000 * 86400000 AS day_start,
         unnest(list_distinct(list_transform(entities.hashtags, lambda h: lower(h.text)))) AS tag
  FROM _latest
), _counts AS (
  SELECT day_start, tag, count(*) AS n_posts FROM _tags WHERE tag IS NOT NULL GROUP BY 1, 2
)
SELECT day_start, tag, n_posts, CAST(rank() OVER (PARTITION BY day_start ORDER BY n_posts DESC) AS INTEGER) AS rank FROM _counts"""

UNIFIED_POSTS_SQL = f"""WITH {FEED_POSTS_CTE}, {ARCHIVE_POSTS_CTE},
_feed AS (
  SELECT id, user_id, lang, text, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ts, feed_partition, feed_offset) AS rn
    FROM posts WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT id, 'feed' AS origin, user_id, lang, text, ts FROM _feed
UNION ALL
SELECT id, 'archive' AS origin, user_id, lang, text, ts FROM archive_posts WHERE id NOT IN (SELECT id FROM _feed)"""
