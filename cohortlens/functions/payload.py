"""Schema-on-read helpers for the JSON payloads of the change logs.

Every leaf is parsed as text with one ``from_json`` per table, then typed with
exact rules: an integer is a JSON integer or trimmed digit text, a decimal must
be finite, and objects or arrays read where text is expected give NULL. A JSON
string that only looks like an object or array stays text.
Malformed JSON yields a struct of NULLs, so all its fields count as absent; a
repeated key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ws

# User document fields the jobs read. Personal data (name, e-mail, tax id) is
# never parsed; the birth date is read only by the demographics job.
USER_FIELDS = (
    "id STRING, gender STRING, risk STRING, `group` STRING, source STRING, "
    "isTest STRING, isTestUser STRING, invalid STRING, "
    "createdAt STRUCT<_seconds: STRING, _nanoseconds: STRING, seconds: STRING, nanos: STRING>, "
    "birthDate STRUCT<_seconds: STRING>, "
    "organization STRUCT<id: STRING, name: STRING, city: STRING, validate: STRING, "
    "testEnvironment: STRING>, "
    "whatsapp STRUCT<authorizedNotifications: STRING, whatsappId: STRING, "
    "lastConfirmationResponseAt: STRING>, "
    "forms STRING, baseline STRING"
)

JOURNEY_FIELDS = (
    "type STRING, enabled STRING, isCompleted STRING, lastSession STRING, score STRING, "
    "lastAccess STRUCT<_seconds: STRING>"
)

SESSION_FIELDS = "sessionNumber STRING, isCompleted STRING, name STRING"

PATH_PARAM_FIELDS = "userId STRING, journeyId STRING"

# Epoch seconds that map to a timestamp between years 1 and 9999.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799

# Stands after a payload while it is checked.
_END = "end of payload"

# Set before JSON strings that start like an object or array, to tell them from real ones.
_TEXT_MARK = "\x01"
# The opening quote of such a string. Inside a string, a quote follows a backslash.
_LIKE_CONTAINER = r'(?<!\\)"(?=[\[{])'

_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse(c: Column, fields: str) -> Column:
    """Parse a JSON payload into a struct whose leaves are all text; NULL unless it is exactly one JSON value."""
    return F.from_json(F.when(is_valid_json(c), with_marks(c)), fields)


def with_marks(c: Column) -> Column:
    """A JSON payload whose leaves ``scalar_text`` can tell apart, even where a string looks like an object."""
    return F.when(c.rlike(_LIKE_CONTAINER), F.regexp_replace(c, _LIKE_CONTAINER, r'"\\u0001')).otherwise(c)


def scalar_text(c: Column) -> Column:
    """Text of a scalar leaf of a marked payload; NULL when the leaf holds a JSON object or array."""
    head = F.substring(c, 1, 1)
    is_array = (head == "[") & F.json_array_length(c).isNotNull()
    return F.when(head == _TEXT_MARK, F.substring(c, 2, 1 << 30)).when(~(is_object_text(c) | is_array) | c.isNull(), c)


def is_object_text(c: Column) -> Column:
    """True when the leaf of a marked payload holds a JSON object."""
    return F.coalesce((F.substring(c, 1, 1) == "{") & F.json_object_keys(c).isNotNull(), F.lit(False))


def json_int(c: Column) -> Column:
    """A JSON integer or trimmed digit text as a long; NULL otherwise ('3.0' is NULL)."""
    t = trim_ws(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("long"))


def json_double(c: Column) -> Column:
    """A finite decimal as a double; NULL for NaN, infinities, blanks and other text."""
    t = trim_ws(c)
    d = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def epoch_seconds_ts(c: Column) -> Column:
    """Timestamp of an integer epoch in seconds; NULL when not an in-range integer."""
    s = json_int(c)
    return F.when(s.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(s))


def json_field(c: Column, path: str) -> Column:
    """Leaf at a JSONPath of a JSON text, as text."""
    return F.get_json_object(c, path)


def text_array(c: Column) -> Column:
    """A JSON array text as an array of element texts; NULL when not an array."""
    return F.from_json(c, "array<string>")


def first_matching(arr: Column, key: str, value: str, field: str) -> Column:
    """``field`` of the first object element of ``arr`` whose ``key`` equals ``value``.

    Elements are JSON texts; a JSON null value gives NULL.
    """
    hits = F.filter(arr, lambda e: F.get_json_object(e, f"$.{key}") == F.lit(value))
    first = F.get(hits, 0)
    return F.get_json_object(first, f"$.{field}")


def is_valid_json(c: Column) -> Column:
    """True when the text is one whole JSON value (duplicate keys allowed).

    Spark's JSON functions stop after the first value and ignore what follows. So
    the text is read as the first of two elements of an array: anything after its
    first value breaks the array or moves the second element.
    """
    return F.coalesce(F.get_json_object(F.concat(F.lit("["), c, F.lit(f',"{_END}"]')), "$[1]") == _END, F.lit(False))
