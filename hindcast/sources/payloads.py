"""Saved forecast responses: parsing, validation and flattening into history rows.

Each saved response (a *payload*) holds one pull of up to a few dozen
locations: a JSON array of records, each with a nested ``location`` object.
Bodies are parsed once into Spark's VARIANT type, which keeps the difference
between a missing key and a JSON null and lets every check run as a native
expression on the payload's own row.  Validation is per payload, so loading
never shuffles: rows stay on the executor that read them until they are
written.

Acceptance (a load is all or nothing per payload):

* ``http_status`` is 200 and the body parses as a JSON array;
* every record has all of ``location``, ``date``, the four phrases,
  ``summary_when``, ``min_temp`` and ``max_temp`` (a present null is fine);
* ``location`` is an object holding ``location_id`` and ``location_name``;
* every non-null ``date`` is a valid ``YYYY-MM-DD`` day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindcast.schemas import PAYLOAD_RECORD
from hindcast.sources.tables import spread

RECORD_KEYS = (
    "location",
    "date",
    "morning_forecast",
    "afternoon_forecast",
    "night_forecast",
    "summary_forecast",
    "summary_when",
    "min_temp",
    "max_temp",
)
LOCATION_KEYS = ("location_id", "location_name")
TEXT_FIELDS = (
    "morning_forecast",
    "afternoon_forecast",
    "night_forecast",
    "summary_forecast",
    "summary_when",
)

# Reasons a payload is rejected, in the order they are checked.
REASONS = ("http_status", "unparsable", "not_array", "missing_key", "null_location", "invalid_date")

_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"^-?[0-9]+(\.0+)?\z"
# Put after a body inside an outer array, to see that the body ended there.
_END = "~end of body"
# A number directly after the name of a field that is read, up to what may follow a number.
_FIELD_NUMBER = (
    rf'("(?:{"|".join((*RECORD_KEYS[1:], *LOCATION_KEYS))})"[ \t\r\n]*:[ \t\r\n]*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n]*[,}])"
)


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns so that each is computed exactly once per row.

    Catalyst pushes a filter below the projection that defines the columns it
    reads, inlining their expressions -- which would parse every body again
    (and, below a repartition, in fewer tasks).  Producing the columns from a
    one-element generator keeps later filters above the computation.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def parse_bodies(payloads: DataFrame, numbers_as_text: bool = False) -> DataFrame:
    """Add ``_is_json`` (whether the whole body is one JSON value) and ``_records`` (its array, or null).

    The parser stops after the first value and ignores what follows, so the
    body is parsed as the first of exactly two elements, the second a mark.

    The parser keeps the value of a number but not how it was written;
    ``numbers_as_text`` turns the numbers of known fields into strings first.
    """
    ok = F.col("http_status") == 200
    body = F.regexp_replace("body", _FIELD_NUMBER, '$1"$2"') if numbers_as_text else F.col("body")
    if not payloads.isStreaming:
        payloads = spread(payloads)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))
    parsed = _once(payloads, {"_pair": F.when(ok, pair)})
    whole = (_get(F.col("_pair"), "$[1]", "string") == _END) & _get(F.col("_pair"), "$[2]", "variant").isNull()
    is_json = F.coalesce(whole, F.lit(False))
    records = F.when(is_json, _get(F.col("_pair"), "$[0]", "array<variant>"))
    return _once(parsed, {"_is_json": is_json, "_records": records}).drop("_pair")


def _read_records(parsed: DataFrame) -> DataFrame:
    """Add ``_rows``: the records read with the explicit record schema, every leaf as text.

    Reading a record costs more than all that is done with it later, so it
    happens once, before the records become rows that are filtered.
    """
    return _once(parsed, {"_rows": F.transform("_records", lambda r: _get(r, "$", PAYLOAD_RECORD.simpleString()))})


def _keys(v: Column) -> Column:
    """Key names of a VARIANT object; null when the value is not an object."""
    return F.map_keys(_get(v, "$", "map<string,variant>"))


def _valid_date_text(text: Column) -> Column:
    return text.rlike(_DATE_PATTERN) & text.try_cast("date").isNotNull()


def record_reason(row: Column, r: Column) -> Column:
    """Why one record rejects its payload -- missing_key, null_location, invalid_date -- or null.

    ``row`` is the record ``r`` read with the record schema.  Only where it has
    a null is the key looked up in the VARIANT itself (a missing key gives SQL
    null, a JSON null does not).
    """
    location = row["location"]
    missing = F.lit(False)
    for k in RECORD_KEYS:
        missing = missing | (row[k].isNull() & _get(r, f"$.{k}", "variant").isNull())
    for k in LOCATION_KEYS:
        missing = missing | (location.isNotNull() & location[k].isNull() & _get(r, f"$.location.{k}", "variant").isNull())
    return (
        F.when(missing, F.lit("missing_key"))
        .when(location.isNull(), F.lit("null_location"))
        .when(row["date"].isNotNull() & ~_valid_date_text(row["date"]), F.lit("invalid_date"))
    )


def with_verdict(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` (null for an accepted payload), ``record_index`` of the offending record, and ``_rows``.

    Record checks run over the payload's own array with higher-order
    functions, so finding the first bad record needs no explode or shuffle.
    The first bad record is a column of its own, so the checks run once per
    payload however often the verdict is read.
    """
    marked = F.transform(
        F.col("_rows"),
        lambda row, i: F.struct(i.alias("i"), record_reason(row, F.get("_records", i)).alias("reason")),
    )
    first_bad = F.get(F.filter(marked, lambda x: x["reason"].isNotNull()), 0)
    staged = _once(_read_records(parsed), {"_first_bad": first_bad})
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_status"))
        .when(~F.col("_is_json"), F.lit("unparsable"))
        .when(F.col("_records").isNull(), F.lit("not_array"))
        .otherwise(F.col("_first_bad.reason"))
    )
    return (
        staged.withColumn("reason", reason)
        .withColumn(
            "record_index",
            F.when(F.col("reason").isin("missing_key", "null_location", "invalid_date"), F.col("_first_bad.i")),
        )
        .drop("_first_bad", "_is_json", "_records")
    )


def payload_defects(payloads: DataFrame) -> DataFrame:
    """Quarantine list: every payload a load must reject, with the first reason found."""
    assessed = with_verdict(parse_bodies(payloads))
    return assessed.where(F.col("reason").isNotNull()).select(
        "payload_id", "source_path", "reason", F.col("record_index").cast("int").alias("record_index")
    )


def _integer(text: Column) -> Column:
    """A temperature sent as a number or as a digit string, as a long; other text gives null."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.regexp_extract(text, r"^(-?[0-9]+)", 1).try_cast("long")
    )


def _exploded(parsed: DataFrame, records: str = "_records", keep_empty: bool = False) -> DataFrame:
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return parsed.select("payload_id", "pulled_at", explode(records).alias("record_index", "_r"))


def scan_payloads(payloads: DataFrame) -> DataFrame:
    """Every record of every status-200 array payload, each leaf as the text it was sent as, without validation."""
    return _scanned(parse_bodies(payloads, numbers_as_text=True))


def _scanned(parsed: DataFrame) -> DataFrame:
    rec = F.col("_r")
    return _exploded(_read_records(parsed), "_rows").select(
        "payload_id",
        F.col("record_index").cast("int").alias("record_index"),
        "pulled_at",
        rec["location"]["location_id"].alias("location_id"),
        rec["location"]["location_name"].alias("location_name"),
        rec["date"].alias("date"),
        *[rec[k].alias(k) for k in TEXT_FIELDS],
        rec["min_temp"].alias("min_temp"),
        rec["max_temp"].alias("max_temp"),
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """History columns from exploded records ``_r``: lift the location, rename date, type the leaves."""
    rec = F.col("_r")
    date_text = rec["date"]
    return records.select(
        "*",
        rec["location"]["location_id"].alias("location_id"),
        rec["location"]["location_name"].alias("location_name"),
        F.when(_valid_date_text(date_text), date_text.try_cast("date")).alias("forecast_date"),
        *[rec[k].alias(k) for k in TEXT_FIELDS],
        _integer(rec["min_temp"]).alias("min_temp"),
        _integer(rec["max_temp"]).alias("max_temp"),
        F.col("pulled_at").alias("ingested_at"),
    ).drop("_r")


HISTORY_OUTPUT = (
    "location_id",
    "location_name",
    "forecast_date",
    "morning_forecast",
    "afternoon_forecast",
    "night_forecast",
    "summary_forecast",
    "summary_when",
    "min_temp",
    "max_temp",
    "ingested_at",
)


def assess_payloads(payloads: DataFrame, limit: int | None = None) -> DataFrame:
    """Parse and assess payloads, optionally cutting each array to its first ``limit`` records first."""
    parsed = parse_bodies(payloads)
    if limit is not None:
        if limit < 0:
            raise ValueError("limit must be >= 0")
        parsed = parsed.withColumn("_records", F.slice("_records", 1, limit))
    return with_verdict(parsed)


def accepted_rows(assessed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """History rows (plus payload_id and record_index) of the accepted payloads.

    With ``keep_empty``, a payload without records has one row, whose record_index is null.
    """
    return flatten_records(_exploded(assessed.where(F.col("reason").isNull()), "_rows", keep_empty))


def outcome_rows(assessed: DataFrame) -> DataFrame:
    """What a load makes of each payload: its history rows if accepted, else one row with the ``reason``.

    Besides the history columns, rows have what a quarantine list needs.
    Both results can be stored in one pass and told apart afterwards.
    """
    records = F.when(F.col("reason").isNull(), F.col("_rows"))
    rows = assessed.select(
        "payload_id", "source_path", "pulled_at", "reason", "record_index", F.explode_outer(records).alias("_r")
    ).where(F.col("_r").isNotNull() | F.col("reason").isNotNull())
    return flatten_records(rows)


def ingest_rows(payloads: DataFrame) -> DataFrame:
    """The history rows a load of ``payloads`` appends: one per record of every accepted payload."""
    return accepted_rows(assess_payloads(payloads)).select(*HISTORY_OUTPUT)


def limit_records(payloads: DataFrame, n: int) -> DataFrame:
    """Load only the first ``n`` records of each payload, assessed on the cut array alone."""
    rows = accepted_rows(assess_payloads(payloads, limit=n))
    return rows.select(
        "payload_id", F.col("record_index").cast("int").alias("record_index"), *HISTORY_OUTPUT
    )


def unknown_payload_fields(payloads: DataFrame) -> DataFrame:
    """Fields of saved records (and of their location objects) that the history does not know."""
    parsed = parse_bodies(payloads).where(F.col("_records").isNotNull())
    r = F.col("_r")
    rec_keys = _keys(r)
    loc_keys = _keys(_get(r, "$.location", "variant"))
    known = F.array(*[F.lit(k) for k in RECORD_KEYS])
    known_loc = F.array(*[F.lit(k) for k in LOCATION_KEYS])
    unknown = F.concat(
        F.transform(
            F.coalesce(F.array_except(rec_keys, known), F.array().cast("array<string>")),
            lambda k: F.struct(F.lit("record").alias("level"), k.alias("field")),
        ),
        F.transform(
            F.coalesce(F.array_except(loc_keys, known_loc), F.array().cast("array<string>")),
            lambda k: F.struct(F.lit("location").alias("level"), k.alias("field")),
        ),
    )
    fields = _exploded(parsed).where(rec_keys.isNotNull()).select(
        "payload_id", "pulled_at", "record_index", F.inline(unknown)
    )
    return fields.groupBy("level", "field").agg(
        F.count_distinct("payload_id").alias("payloads"),
        F.count(F.lit(1)).alias("records"),
        F.min("pulled_at").alias("first_pulled_at"),
    )


def duplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Groups of payloads saved more than once: equal pull instant, status and body.

    Candidates are found on a SHA-256 of the body, so only ids and digests
    are shuffled for the whole table; bodies are compared byte for byte only
    within the (few) candidate groups.
    """
    keyed = payloads.withColumn("_digest", F.sha2(F.col("body"), 256))
    group_key = ["pulled_at", "http_status", "_digest"]
    candidates = (
        keyed.groupBy(*group_key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    )
    suspects = keyed.join(candidates, group_key, "left_semi")
    groups = suspects.groupBy("pulled_at", "http_status", "body").agg(
        F.min_by("payload_id", F.struct("saved_at", "payload_id")).alias("kept_payload_id"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("payload_id")).alias("payload_ids"),
    )
    return groups.where(F.col("copies") > 1).select("kept_payload_id", "pulled_at", "copies", "payload_ids")


def late_payloads(payloads: DataFrame, hours: int = 24) -> DataFrame:
    """Payloads saved more than ``hours`` after their pull (exactly ``hours`` is on time)."""
    from hindcast.functions import local_date

    delay = F.unix_micros("saved_at") - F.unix_micros("pulled_at")
    return payloads.where(delay > F.lit(hours * 3_600_000_000)).select(
        "payload_id",
        "pulled_at",
        "saved_at",
        local_date("pulled_at").alias("issue_date"),
        (delay / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )


def missing_fields(payloads: DataFrame) -> DataFrame:
    """One row per record of a status-200 array payload that lacks a required key.

    ``missing`` lists the absent keys, top-level names first and
    ``location.<key>`` for keys absent from an object location.  A present
    null is not missing.
    """
    parsed = parse_bodies(payloads).where(F.col("_records").isNotNull())
    r = F.col("_r")
    keys = F.coalesce(_keys(r), F.array().cast("array<string>"))
    loc_keys = _keys(_get(r, "$.location", "variant"))
    top = F.array_except(F.array(*[F.lit(k) for k in RECORD_KEYS]), keys)
    nested = F.transform(
        F.coalesce(F.array_except(F.array(*[F.lit(k) for k in LOCATION_KEYS]), loc_keys), F.array().cast("array<string>")),
        lambda k: F.concat(F.lit("location."), k),
    )
    rows = _exploded(parsed).select(
        "payload_id", F.col("record_index").cast("int").alias("record_index"), F.concat(top, nested).alias("missing")
    )
    return rows.where(F.size("missing") > 0)


def typed_records(payloads: DataFrame) -> DataFrame:
    """Every record of every status-200 array payload converted to the history types.

    ``invalid_fields`` names the leaves that are present and non-null but do
    not convert (a date that is not a valid YYYY-MM-DD day, a temperature that
    is not an integer); they become null in the typed columns.
    """
    scanned = _scanned(parse_bodies(payloads))
    date_ok = _valid_date_text(F.col("date"))
    min_ok = F.col("min_temp").rlike(_INTEGER_PATTERN)
    max_ok = F.col("max_temp").rlike(_INTEGER_PATTERN)
    invalid = F.filter(
        F.array(
            F.when(F.col("date").isNotNull() & ~date_ok, F.lit("date")),
            F.when(F.col("min_temp").isNotNull() & ~min_ok, F.lit("min_temp")),
            F.when(F.col("max_temp").isNotNull() & ~max_ok, F.lit("max_temp")),
        ),
        lambda x: x.isNotNull(),
    )
    return scanned.select(
        "payload_id",
        "record_index",
        "location_id",
        "location_name",
        F.when(date_ok, F.col("date").try_cast("date")).alias("forecast_date"),
        *TEXT_FIELDS,
        _integer(F.col("min_temp")).alias("min_temp"),
        _integer(F.col("max_temp")).alias("max_temp"),
        F.col("pulled_at").alias("ingested_at"),
        invalid.alias("invalid_fields"),
    )


def flatten_all_records(payloads: DataFrame) -> DataFrame:
    """History columns of every record of every status-200 array payload, without validation."""
    return flatten_records(_exploded(_read_records(parse_bodies(payloads)), "_rows")).select(
        "payload_id", F.col("record_index").cast("int").alias("record_index"), *HISTORY_OUTPUT
    )


def pull_stamps(payloads: DataFrame) -> DataFrame:
    """Per accepted payload: its pull instant, the rows it yields and how many instants they carry."""
    rows = accepted_rows(assess_payloads(payloads), keep_empty=True)
    stamp = F.when(F.col("record_index").isNotNull(), F.col("ingested_at"))
    return rows.groupBy("payload_id", F.col("pulled_at").alias("ingested_at")).agg(
        F.count("record_index").alias("records"), F.count_distinct(stamp).alias("instants")
    )
