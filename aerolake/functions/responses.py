"""Reading stored API responses.

A response row holds one HTTP request for one (day, station) key: its status
code and raw body. A 200 body is a JSON array of records. Bodies are judged
with ``json_array_length``, which is null for anything that is not one
complete JSON array (truncated text, error objects, null); ``from_json`` alone
cannot be the test, since it reads a lone object as a one-element array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one record in a response body; "unit" appears in later bodies.
RECORD_TYPE = T.StructType([
    T.StructField("station_number", T.LongType()),
    T.StructField("formula", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp_measured", T.StringType()),
    T.StructField("unit", T.StringType()),
])
BODY_TYPE = T.ArrayType(RECORD_TYPE)

OK, EMPTY, HTTP_ERROR, TIMEOUT, BAD_BODY = "ok", "empty", "http_error", "timeout", "bad_body"
FAILED_OUTCOMES = (HTTP_ERROR, TIMEOUT, BAD_BODY)


def body_length(status: Column | str = "status_code", body: Column | str = "body") -> Column:
    """Number of records of a 200 response whose body is a JSON array, else null."""
    status = F.col(status) if isinstance(status, str) else status
    body = F.col(body) if isinstance(body, str) else body
    return F.when(status == 200, F.json_array_length(body))


def outcome(status: Column | str = "status_code", n_records: Column | str = "n_records") -> Column:
    """ok, empty, http_error, timeout or bad_body."""
    status = F.col(status) if isinstance(status, str) else status
    n = F.col(n_records) if isinstance(n_records, str) else n_records
    return (F.when(status.isNull(), F.lit(TIMEOUT))
            .when(status != 200, F.lit(HTTP_ERROR))
            .when(n.isNull(), F.lit(BAD_BODY))
            .when(n == 0, F.lit(EMPTY))
            .otherwise(F.lit(OK)))


def _elements(body: Column, wanted: bool) -> Column:
    """The body's array elements that can be records (objects and JSON null), or those that can't."""
    def fits(element: Column) -> Column:
        kind = F.schema_of_variant(element)
        return (kind.startswith("OBJECT") | (kind == "VOID")) == wanted

    return F.filter(F.from_json(body, "array<variant>"), fits)


def records(body: Column | str = "body") -> Column:
    """The body as an array of typed records (field type mismatches read as null).

    Elements that aren't records are left out; ``stray_elements`` has them. A
    body is read as a whole, and element by element only if that fails.
    """
    body = F.col(body) if isinstance(body, str) else body
    return F.coalesce(F.from_json(body, BODY_TYPE),
                      F.transform(_elements(body, True), lambda x: F.from_json(F.to_json(x), RECORD_TYPE)))


def stray_elements(body: Column | str = "body") -> Column:
    """JSON text of the elements of the body's array that aren't records."""
    body = F.col(body) if isinstance(body, str) else body
    strays = F.transform(_elements(body, False), lambda x: F.to_json(x))
    return F.when(F.from_json(body, BODY_TYPE).isNull(), strays).otherwise(F.array().cast("array<string>"))


def instant(text: Column | str) -> Column:
    """ISO-8601 text read as an instant; text without a zone is UTC; null when it does not parse.

    The zone is made explicit before casting, because a cast of zone-less
    text would read it in the session time zone.
    """
    text = F.col(text) if isinstance(text, str) else text
    text = F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), F.concat(text, F.lit("T00:00:00Z"))).otherwise(text)
    zoned = text.rlike(r"(Z|z|[T ].*[+-]\d\d(:?\d\d)?)$")
    return F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")
