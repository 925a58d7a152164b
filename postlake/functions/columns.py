"""Column functions shared by the lake's jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Post times are ISO-8601 text such as
``2025-03-04T09:00:00.000Z``; anything else (empty, ``junk``, other layouts,
impossible dates) reads as null instead of failing the job.

Each function has a DuckDB SQL twin (``*_SQL`` templates with a ``{c}``
placeholder) used by the reference queries that test the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout of a post time: UTC with milliseconds and a 'Z'.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

# Run intervals start at 09:00 UTC and are labelled by their start date.
INTERVAL_START_HOUR = 9

# A whole-word boundary: not a letter, digit or underscore (Unicode-aware).
WORD_CHAR_CLASS = r"[\p{L}\p{N}_]"

# A mention: '@' not preceded by a word character, then ASCII word characters.
MENTION_PATTERN = r"(?<![\p{L}\p{N}_])@([A-Za-z0-9_]+)"

# A hashtag: '#' not preceded by a word character, then word characters (any script).
HASHTAG_PATTERN = r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_time(c) -> Column:
    """True when the text is a real UTC time in the accepted layout."""
    c = _col(c)
    return F.coalesce(
        c.rlike(TIME_SHAPE) & F.try_to_timestamp(c, F.lit(TIME_FORMAT)).isNotNull(),
        F.lit(False),
    )


def post_time(c) -> Column:
    """The instant written in the text, or null when the text is not valid."""
    c = _col(c)
    return F.when(c.rlike(TIME_SHAPE), F.try_to_timestamp(c, F.lit(TIME_FORMAT)))


def event_date(c) -> Column:
    """The calendar date written in a valid time (no time-zone shift)."""
    c = _col(c)
    return F.when(is_valid_time(c), F.to_date(F.substring(c, 1, 10)))


def utc_hour(c) -> Column:
    """The hour written in a valid time, 0 to 23."""
    c = _col(c)
    return F.when(is_valid_time(c), F.substring(c, 12, 2).cast("int"))


def interval_date(c) -> Column:
    """Label of the 09:00-to-09:00 UTC run interval a valid time falls in."""
    c = _col(c)
    d = event_date(c)
    return F.when(utc_hour(c) < INTERVAL_START_HOUR, F.date_sub(d, 1)).otherwise(d)


def interval_start(label) -> Column:
    """09:00 UTC on the label date, as a timestamp."""
    return F.make_timestamp(
        F.year(label), F.month(label), F.dayofmonth(label),
        F.lit(INTERVAL_START_HOUR), F.lit(0), F.lit(0), F.lit("UTC"),
    )


def interval_end(label) -> Column:
    return interval_start(F.date_add(label, 1))


def interval_labels(label) -> Column:
    """Text labels of a run interval: ``yyyy-MM-dd``, ``yyyyMMdd`` and its bounds.

    The bounds are written as the search service expects them, with a
    literal ``.00Z`` ending (for example ``2024-03-04T09:00:00.00Z``).
    """
    bound = "yyyy-MM-dd'T'HH:mm:ss'.00Z'"
    return F.struct(
        F.date_format(label, "yyyy-MM-dd").alias("label"),
        F.date_format(label, "yyyyMMdd").alias("compact_label"),
        F.date_format(interval_start(label), bound).alias("start_time"),
        F.date_format(interval_end(label), bound).alias("end_time"),
    )


def page_cursor(payload) -> Column:
    """The cursor to the next page in a raw response (null on the last page)."""
    return F.get_json_object(_col(payload), "$.meta.next_token")


def encode_page(page) -> Column:
    """A decoded page back to one line of JSON text."""
    return F.to_json(_col(page))


def weekday(d) -> Column:
    """English three-letter day name (Mon to Sun); null for a null date."""
    return F.date_format(_col(d), "E")


def word_pattern(term: str) -> str:
    """Case-insensitive whole-token pattern for a literal term."""
    quoted = "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return f"(?iu)(?<!{WORD_CHAR_CLASS}){quoted}(?!{WORD_CHAR_CLASS})"


def mentions_word(c, term: str) -> Column:
    """True when the text holds the term as a whole word, case ignored."""
    return F.coalesce(_col(c).rlike(word_pattern(term)), F.lit(False))


def mention_handles(c) -> Column:
    """Lower-cased @handles of a text, as an array (empty for null text)."""
    handles = F.regexp_extract_all(_col(c), F.lit(MENTION_PATTERN), 1)
    return F.transform(F.coalesce(handles, F.array().cast("array<string>")), F.lower)


def n_elements(c) -> Column:
    """Number of elements of an array; 0 for a null array."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def hashtags(c) -> Column:
    """Lower-cased #hashtags of a text, as an array (empty for null text)."""
    tags = F.regexp_extract_all(_col(c), F.lit(HASHTAG_PATTERN), 1)
    return F.transform(F.coalesce(tags, F.array().cast("array<string>")), F.lower)


def words(c) -> Column:
    """Lower-cased runs of letters of a text, as an array (null for null text)."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+)"), 1), F.lower)


def id_bucket(c) -> Column:
    """Storage bucket of a post id: its length and first four digits.

    Post ids grow with time, so a bucket holds posts of a few days, and new
    posts touch few buckets (theirs and those of posts loaded again).
    """
    c = _col(c)
    return F.concat(F.length(c).cast("string"), F.lit("-"), F.substring(c, 1, 4))


def whole_seconds(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (timestamps), truncated toward zero."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (micros.cast("decimal(20,0)") / 1_000_000).cast("bigint")


# DuckDB twins of the functions above, for reference queries.
VALID_TIME_SQL = (
    "coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z')"
    " and try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ') is not null, false)"
)
POST_TIME_SQL = "(case when " + VALID_TIME_SQL + " then try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ') end)"
EVENT_DATE_SQL = "cast(" + POST_TIME_SQL + " as date)"
INTERVAL_DATE_SQL = "cast((" + POST_TIME_SQL + " - interval 9 hour) as date)"
WEEKDAY_SQL = "strftime({c}, '%a')"


def sql(template: str, c: str) -> str:
    return template.format(c=c)


def word_match_sql(c: str, term_expr: str) -> str:
    """Whole-word, case-insensitive match of the term given by SQL ``term_expr``."""
    return (
        f"coalesce(regexp_matches({c}, '(^|[^\\p{{L}}\\p{{N}}_])\\Q' || {term_expr} || "
        f"'\\E($|[^\\p{{L}}\\p{{N}}_])', 'i'), false)"
    )
