"""Typed fields of a weather document, read from its raw JSON text.

The body is parsed once into a VARIANT (``try_parse_json``): text that is not
JSON gives NULL instead of failing the job, numbers keep their exact decimal
value, and the JSON type of a member can be tested with ``schema_of_variant``.
Leaves are read as text and then cast, so a humidity of ``"12"`` is 12 while
``65.5`` is rejected, as a cast of extracted JSON text to an integer would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A whole number; only a JSON number can have a sign, see ``whole_number_text``.
WHOLE_NUMBER = r"^-?[0-9]+$"
# ISO-8601 date-time that ends in Z or a numeric UTC offset.
ISO_WITH_ZONE = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)(Z|z|[+-]\d{2}(:?\d{2})?)$"


def parsed(body: Column) -> Column:
    """The body as a VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(body)


def json_type(v: Column, path: str) -> Column:
    """JSON type of the member at ``path`` (``'STRING'``, ``'OBJECT<...'``), or NULL."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def text_at(v: Column, path: str) -> Column:
    """Member at ``path`` as text; NULL if missing or JSON null."""
    return F.try_variant_get(v, path, "string")


def whole_number_text(v: Column, path: str) -> Column:
    """Member at ``path`` as text, with its quotes if it is a string of anything but digits."""
    text = text_at(v, path)
    quoted = json_type(v, path).eqNullSafe("STRING") & ~text.rlike("^[0-9]+$")
    return F.when(quoted, F.concat(F.lit('"'), text, F.lit('"'))).otherwise(text)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def whole_number_ok(text: Column) -> Column:
    """Absent/null passes; otherwise a whole number that fits an int."""
    return text.isNull() | (text.rlike(WHOLE_NUMBER) & text.try_cast("int").isNotNull())


def as_int(text: Column) -> Column:
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))


def as_decimal(text: Column, places: int, to_type: str) -> Column:
    """Numeric text rounded half away from zero to ``places``; NULL if not numeric."""
    return F.round(text.try_cast("decimal(38,10)"), places).try_cast(to_type)


def utc_from_iso(text: Column) -> Column:
    """ISO-8601 text with Z or an offset -> UTC wall-clock ``timestamp_ntz``.

    Independent of the session time zone: the local part is parsed as a
    zone-less time and the offset subtracted.  NULL if the text has no zone
    or does not parse.
    """
    local = F.regexp_extract(text, ISO_WITH_ZONE, 1)
    zone = F.regexp_extract(text, ISO_WITH_ZONE, 4)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    hours = F.when(F.length(digits) >= 2, F.substring(digits, 1, 2).cast("int")).otherwise(F.lit(0))
    minutes = F.when(F.length(digits) == 4, F.substring(digits, 3, 2).cast("int")).otherwise(F.lit(0))
    offset = F.make_dt_interval(F.lit(0), sign * hours, sign * minutes, F.lit(0))
    ts = F.when(text.rlike(ISO_WITH_ZONE), F.replace(local, F.lit(" "), F.lit("T")).try_cast("timestamp_ntz"))
    return ts - offset


def reading_fields(v: Column) -> dict[str, Column]:
    """The six typed reading fields, keyed by staging column name."""
    return {
        "extracted_temperature": as_decimal(text_at(v, "$.main.temp"), 2, "decimal(5,2)"),
        "extracted_humidity": as_int(whole_number_text(v, "$.main.humidity")),
        "extracted_pressure": as_int(whole_number_text(v, "$.main.pressure")),
        "weather_main": text_at(v, "$.weather[0].main"),
        "weather_description": text_at(v, "$.weather[0].description"),
        "wind_speed": as_decimal(text_at(v, "$.wind.speed"), 2, "decimal(5,2)"),
    }


PROBE_COLUMNS = ["_is_object", "_name_is_text", "_extracted_at", "_hum", "_pres"]


def with_probes(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_doc`` (the parsed body) and the probe columns used to validate it.

    Each expensive value is its own column, computed once per row: the JSON
    text is parsed once, each path read once, and later expressions refer to
    these columns instead of repeating the parse inside conditional branches
    (where common-subexpression elimination does not apply).
    """
    doc = df.withColumn("_doc", parsed(F.col(body)))
    v = F.col("_doc")
    probes = doc.withColumns({
        "_is_object": is_object(v),
        "_name_is_text": F.coalesce(json_type(v, "$.name") == "STRING", F.lit(False)),
        "_ts_text": text_at(v, "$._metadata.extraction_timestamp"),
        "_hum": whole_number_text(v, "$.main.humidity"),
        "_pres": whole_number_text(v, "$.main.pressure"),
    })
    return probes.withColumn("_extracted_at", utc_from_iso(F.col("_ts_text"))).drop("_ts_text")


def rejection_reason() -> Column:
    """First reason a probed document cannot be staged, or NULL when valid.

    invalid_json, missing_name, missing_extraction_time, bad_humidity,
    bad_pressure -- checked in that order, over the ``with_probes`` columns.
    """
    return (F.when(~F.col("_is_object"), "invalid_json")
            .when(~F.col("_name_is_text"), "missing_name")
            .when(F.col("_extracted_at").isNull(), "missing_extraction_time")
            .when(~whole_number_ok(F.col("_hum")), "bad_humidity")
            .when(~whole_number_ok(F.col("_pres")), "bad_pressure"))
