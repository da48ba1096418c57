"""Weather operators: validation and staging of landed documents, city-name
mapping, and the daily roll-up per canonical city.

A document is parsed once per row (``try_parse_json``) and never collected.
The daily roll-up is one hash aggregate per (city, day); its output grows with
cities x days, not with the number of readings.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import weather_json as wj
from tillcast.functions.numeric import rounded_mean, rounded_share

READING_COLUMNS = [
    "ingestion_id", "city_name", "raw_json", "extracted_temperature", "extracted_humidity",
    "extracted_pressure", "weather_main", "weather_description", "wind_speed",
    "extraction_timestamp", "ingested_at",
]


def body_identity(body: Column) -> Column:
    """Content identity of a document: SHA-256 of its exact text."""
    return F.sha2(body, 256)


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Each landed document with its parsed form (``_doc``), probe columns and
    its first rejection reason (NULL when it can be staged).

    The result carries observed metrics (documents, valid).  The ``observe``
    node also stops later filters from being pushed below the parse, where
    each CASE branch would parse the document again.
    """
    classified = wj.with_probes(payloads).withColumn("reason", wj.rejection_reason())
    return classified.observe(f"weather_documents_{uuid.uuid4().hex[:8]}",
                              F.count(F.lit(1)).alias("documents"),
                              F.count_if(F.col("reason").isNull()).alias("valid"))


def extract_weather_fields(payloads: DataFrame) -> DataFrame:
    """The six typed fields of every JSON-object document with usable humidity
    and pressure (absent, null, whole numbers or digit strings)."""
    probed = classify_payloads(payloads.select("payload_id", "body"))
    ok = F.col("_is_object") & wj.whole_number_ok(F.col("_hum")) & wj.whole_number_ok(F.col("_pres"))
    fields = wj.reading_fields(F.col("_doc"))
    return probed.where(ok).select(
        "payload_id",
        fields["extracted_temperature"].alias("temperature"),
        fields["extracted_humidity"].alias("humidity"),
        fields["extracted_pressure"].alias("pressure"),
        fields["weather_main"].alias("weather_main"),
        fields["weather_description"].alias("weather_description"),
        fields["wind_speed"].alias("wind_speed"))


def quarantine(payloads: DataFrame) -> DataFrame:
    """Documents that cannot be staged, with the first reason each fails."""
    return (classify_payloads(payloads).where(F.col("reason").isNotNull())
            .select("payload_id", "object_key", "reason"))


def typed_documents(payloads: DataFrame, keep: Sequence[str] = ("payload_id", "object_key")) -> DataFrame:
    """Every landed document with its rejection reason and typed reading
    fields, from a single parse of each body; of the other columns, those in ``keep``."""
    classified = classify_payloads(payloads)
    doc = F.col("_doc")
    fields = wj.reading_fields(doc)
    return classified.select(
        *[c for c in keep if c in payloads.columns],
        "body", "reason",
        wj.text_at(doc, "$.name").alias("city_name"),
        *[fields[k].alias(k) for k in ["extracted_temperature", "extracted_humidity",
                                       "extracted_pressure", "weather_main",
                                       "weather_description", "wind_speed"]],
        F.col("_extracted_at").alias("extraction_timestamp"))


def readings_from_typed(typed: DataFrame, ingested_at: dt.datetime | str, bodies_distinct: bool = False
                        ) -> DataFrame:
    """Staging rows from typed documents: valid ones, one per distinct body.

    Retried uploads of the same body collapse to one reading; the identity is
    a hash of the text, so a rerun over overlapping input yields the same ids.
    ``bodies_distinct`` skips the deduplication when the input has one row
    per body already.
    """
    valid = typed.where(F.col("reason").isNull())
    if not bodies_distinct:
        valid = valid.dropDuplicates(["body"])
    return valid.select(
        body_identity(F.col("body")).alias("ingestion_id"),
        "city_name",
        F.col("body").alias("raw_json"),
        "extracted_temperature", "extracted_humidity", "extracted_pressure", "weather_main",
        "weather_description", "wind_speed", "extraction_timestamp",
        F.lit(str(ingested_at)).cast("timestamp_ntz").alias("ingested_at"),
    )


def distinct_documents(payloads: DataFrame, ingested_at: dt.datetime | str) -> DataFrame:
    """Staging rows of the valid documents, one per distinct body, and the
    rejected documents, told apart by ``reason``.

    Each body is parsed and hashed where it is read.  Its text is shuffled once,
    to meet its copies; rejected documents go without their text.
    """
    valid = F.isnull("reason")
    rows = typed_documents(payloads).select(
        "payload_id", "object_key", "reason", F.when(valid, body_identity(F.col("body"))).alias("ingestion_id"),
        "city_name", F.when(valid, F.col("body")).alias("raw_json"), "extracted_temperature", "extracted_humidity",
        "extracted_pressure", "weather_main", "weather_description", "wind_speed", "extraction_timestamp",
        F.lit(str(ingested_at)).cast("timestamp_ntz").alias("ingested_at"), F.to_date("extraction_timestamp").alias("reading_date"),
        F.date_trunc("hour", "extraction_timestamp").alias("reading_hour"))
    key = F.coalesce("ingestion_id", "payload_id")
    return rows.withColumn("document_key", key).dropDuplicates(["document_key"]).drop("document_key")


def stage_readings(payloads: DataFrame, ingested_at: dt.datetime | str) -> DataFrame:
    """Valid documents as staging rows, one per distinct body text.

    Bodies are made distinct first (a hash aggregate on the text alone), so
    retried copies are never parsed.
    """
    bodies = payloads.select("body").distinct()
    return readings_from_typed(typed_documents(bodies), ingested_at, bodies_distinct=True)


def reading_arrivals(payloads: DataFrame) -> DataFrame:
    """One row per distinct valid body: its typed fields, without the text, and
    when its first copy landed (``arrived_at``).

    Documents are parsed where they are read and made distinct by the hash of
    their text, so no text is shuffled.
    """
    typed = typed_documents(payloads, keep=["landed_at"]).where(F.col("reason").isNull())
    return (typed.withColumn("ingestion_id", body_identity(F.col("body")))
            .groupBy("ingestion_id", "city_name", "extracted_temperature", "extracted_humidity",
                     "extracted_pressure", "weather_main", "extraction_timestamp")
            .agg(F.min("landed_at").alias("arrived_at")))


def late_days(arrivals: DataFrame, lateness_hours: int = 1) -> DataFrame:
    """UTC days with readings that arrived more than ``lateness_hours`` after the day's end."""
    day = F.to_date("extraction_timestamp")
    closes = F.date_add(day, 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(lateness_hours))
    return (arrivals.where(F.col("arrived_at") > closes)
            .groupBy(day.alias("reading_date"))
            .agg(F.count(F.lit(1)).alias("late_readings"), F.max("arrived_at").alias("last_arrived_at")))


def missing_hours(readings: DataFrame, aliases: DataFrame, stores: DataFrame, start: dt.date | str,
                  end: dt.date | str) -> DataFrame:
    """Gaps of whole UTC hours without any reading, per store city, from the
    first hour of ``start`` to the last of ``end``.

    Hours are numbered from the start of the span.  Each city gets a closing
    mark one hour past the span, so a gap is the distance between two
    neighbouring hours that the city has; a city's hours are bounded by the span.
    """
    first = F.lit(str(start)).cast("date")
    hours = F.date_diff(F.date_add(F.lit(str(end)).cast("date"), 1), first) * 24
    cities = stores.select("city_name").distinct()
    at = F.col("extraction_timestamp")
    present = (normalize_city(readings.select("city_name", "extraction_timestamp"), aliases)
               .select("city_name", (F.date_diff(F.to_date(at), first) * 24 + F.hour(at)).alias("hour"))
               .where((F.col("hour") >= 0) & (F.col("hour") < hours)).distinct()
               .join(cities, "city_name", "left_semi"))
    marks = present.unionByName(cities.withColumn("hour", hours))
    before = F.lag("hour", 1, -1).over(Window.partitionBy("city_name").orderBy("hour"))

    def start_of(hour: Column) -> Column:
        return first.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)

    return (marks.withColumn("before", before).where(F.col("hour") > F.col("before") + 1)
            .select("city_name", start_of(F.col("before") + 1).alias("gap_start"),
                    start_of(F.col("hour") - 1).alias("gap_end"),
                    (F.col("hour") - F.col("before") - 1).cast("bigint").alias("missing_hours")))


def archive_differences(readings: DataFrame, archived: DataFrame) -> DataFrame:
    """Per UTC day, staged readings without an archived line and archived lines
    without a staged reading; days on which both agree give no row.

    ``archived`` holds the stored lines (``value``) and their date folders.
    Both sides are reduced to the hash of the line as the archive stores it,
    and meet in one aggregate.
    """
    staged = archive_rows(readings)
    day = F.make_date(*[F.col(part).cast("int") for part in ("year", "month", "day")])
    sides = [side.select(day.alias("reading_date"), F.sha2("value", 256).alias("line"),
                         F.lit(i == 0).alias("staged"), F.lit(i == 1).alias("archived"))
             for i, side in enumerate((staged, archived))]
    lines = (sides[0].unionByName(sides[1]).groupBy("reading_date", "line")
             .agg(F.count_if("staged").alias("staged"), F.count_if("archived").alias("archived")))
    only_staged, only_archived = (F.sum(F.when(F.col(other) == 0, F.col(own)).otherwise(0))
                                  for own, other in (("staged", "archived"), ("archived", "staged")))
    return (lines.groupBy("reading_date")
            .agg(only_staged.alias("staged_not_archived"), only_archived.alias("archived_not_staged"))
            .where((F.col("staged_not_archived") > 0) | (F.col("archived_not_staged") > 0)))


def archive_rows(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Readings as single-line documents with their UTC hour partition values and the columns in ``keep``.

    A document already on one line is stored as received; a pretty-printed
    one is re-serialized on one line (values and non-ASCII text kept), so
    only those are parsed again.
    """
    ts = F.col("extraction_timestamp")
    raw = F.col("raw_json")
    one_line = F.when(raw.contains("\n") | raw.contains("\r"), F.to_json(wj.parsed(raw))).otherwise(raw)
    return readings.select(
        *keep, one_line.alias("value"),
        F.date_format(ts, "yyyy").alias("year"), F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"), F.date_format(ts, "HH").alias("hour"))


def normalize_city(df: DataFrame, aliases: DataFrame, column: str = "city_name",
                   out: str | None = None) -> DataFrame:
    """Map ``column`` to the canonical store-table spelling by exact alias match.

    Names with no alias keep their text.  The alias table is a fixed lookup;
    Spark broadcasts it under the broadcast threshold.
    """
    out = out or column
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("city_name").alias("_canonical"))
    joined = df.join(lookup, F.col(column) == F.col("_alias"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_canonical"), F.col(column))).drop("_alias", "_canonical")


def city_names(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """payload_id, raw name and canonical name of every JSON document with a text name."""
    named = (classify_payloads(payloads.select("payload_id", "body"))
             .where(F.col("_is_object") & F.col("_name_is_text"))
             .select("payload_id", wj.text_at(F.col("_doc"), "$.name").alias("raw_name")))
    return normalize_city(named, aliases, "raw_name", "city_name").select("payload_id", "raw_name", "city_name")


def _reading_day(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    return (normalize_city(readings.select("city_name", "extraction_timestamp", "extracted_temperature",
                                           "extracted_humidity", "extracted_pressure", "weather_main"),
                           aliases)
            .withColumn("date", F.to_date("extraction_timestamp")))


def daily_weather(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per canonical city and UTC day of the staged readings.

    Mean temperature to 2 places; humidity and pressure means to integers
    (half away from zero); the most frequent condition with ties to the lowest
    value; precipitation 0, as no source reports it.
    """
    return (_reading_day(readings, aliases)
            .groupBy("date", "city_name")
            .agg(rounded_mean("extracted_temperature", 2, "decimal(5,2)").alias("avg_temperature"),
                 F.min("extracted_temperature").alias("min_temperature"),
                 F.max("extracted_temperature").alias("max_temperature"),
                 rounded_mean("extracted_humidity", 0, "int").alias("avg_humidity"),
                 rounded_mean("extracted_pressure", 0, "int").alias("avg_pressure"),
                 F.lit(0).cast("decimal(6,2)").alias("total_precipitation"),
                 F.mode("weather_main", deterministic=True).alias("dominant_weather"),
                 F.count(F.lit(1)).cast("int").alias("measurements_count")))


PART_KEY = ["load_id", "date", "city_name", "weather_main"]


def day_parts(readings: DataFrame) -> DataFrame:
    """Sums from which daily weather can be put together, whatever else arrives later.

    One row per load, UTC day, city as written and condition, so that parts of
    several loads add up and a changed alias table applies to old days too.
    ``readings`` are staging rows with their ``load_id``.
    """
    sums = {"temperature": "extracted_temperature", "humidity": "extracted_humidity", "pressure": "extracted_pressure"}
    return (readings.withColumn("date", F.to_date("extraction_timestamp")).groupBy(*PART_KEY)
            .agg(F.count(F.lit(1)).alias("readings"),
                 *(f(column).alias(f"{name}_{kind}") for name, column in sums.items() for kind, f in (("sum", F.sum), ("count", F.count))),
                 F.min("extracted_temperature").alias("min_temperature"), F.max("extracted_temperature").alias("max_temperature")))


def daily_weather_from_parts(parts: DataFrame, aliases: DataFrame) -> DataFrame:
    """The rows of ``daily_weather`` from the stored ``day_parts``; a part stored twice counts once."""
    columns = [c for c in parts.columns if c not in PART_KEY and not c.startswith(("min_", "max_"))]
    extremes = [F.min("min_temperature").alias("min_temperature"), F.max("max_temperature").alias("max_temperature")]
    conditions = (normalize_city(parts.dropDuplicates(PART_KEY), aliases).groupBy("date", "city_name", "weather_main")
                  .agg(*(F.sum(c).alias(c) for c in columns), *extremes))
    most = F.min(F.when(F.isnotnull("weather_main"), F.struct((-F.col("readings")).alias("n"), "weather_main")))
    days = conditions.groupBy("date", "city_name").agg(*(F.sum(c).alias(c) for c in columns), *extremes, most.alias("most"))
    return days.select(
        "date", "city_name", rounded_share("temperature_sum", "temperature_count", 2, "decimal(5,2)").alias("avg_temperature"),
        "min_temperature", "max_temperature", rounded_share("humidity_sum", "humidity_count", 0, "int").alias("avg_humidity"),
        rounded_share("pressure_sum", "pressure_count", 0, "int").alias("avg_pressure"),
        F.lit(0).cast("decimal(6,2)").alias("total_precipitation"), F.col("most.weather_main").alias("dominant_weather"),
        F.col("readings").cast("int").alias("measurements_count"))


def dominant_weather(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Most frequent condition per city and day, with how often it occurs.

    Counts per (city, day, condition) first -- partial aggregation reduces a
    busy city to a handful of rows per task -- then one row per city-day picks
    the largest count, ties to the lowest condition in binary order.
    """
    counts = (_reading_day(readings, aliases)
              .groupBy("date", "city_name", "weather_main").agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.when(F.col("weather_main").isNotNull(),
                        F.struct((-F.col("n")).alias("neg_n"), F.col("weather_main").alias("w"))))
    return (counts.groupBy("date", "city_name").agg(best.alias("b"))
            .select("date", "city_name", F.col("b.w").alias("dominant_weather"),
                    F.coalesce(-F.col("b.neg_n"), F.lit(0)).cast("bigint").alias("occurrences")))


def purge_expired(readings: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Readings at or after midnight of ``as_of - days``."""
    cutoff = F.date_sub(F.lit(str(as_of)).cast("date"), days).cast("timestamp_ntz")
    return readings.where(F.col("extraction_timestamp") >= cutoff)


def unmatched_weather_cities(readings: DataFrame, aliases: DataFrame, stores: DataFrame) -> DataFrame:
    """Mapped weather city names that match no store city."""
    mapped = normalize_city(readings.select("city_name", "extraction_timestamp"), aliases)
    store_cities = stores.select("city_name").distinct()
    return (mapped.join(store_cities, "city_name", "left_anti")
            .groupBy("city_name")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("extraction_timestamp").alias("first_seen"),
                 F.max("extraction_timestamp").alias("last_seen")))


def attach_ingest_metadata(documents: DataFrame, extraction_time: str, logical_date: str,
                           body: str = "body") -> DataFrame:
    """Add the ``_metadata`` envelope to each JSON object document.

    The document is read as a map of member name to VARIANT, so every other
    member keeps its value, type and non-ASCII text; any earlier envelope is
    replaced.  Member order is not preserved (JSON objects are unordered).
    """
    members = F.from_json(F.col(body), "map<string,variant>")
    doc = wj.parsed(F.col(body))
    name = F.when(F.coalesce(wj.json_type(doc, "$.name") == "STRING", F.lit(False)), wj.text_at(doc, "$.name"))
    envelope = F.to_json(F.struct(
        F.lit(extraction_time).alias("extraction_timestamp"),
        F.lit(logical_date).alias("logical_date"),
        name.alias("city_requested")), {"ignoreNullFields": "false"})
    merged = F.map_concat(F.map_filter(members, lambda k, _: k != "_metadata"),
                          F.create_map(F.lit("_metadata"), F.parse_json(envelope)))
    return documents.withColumn("document", F.to_json(merged))
