"""CSV seeds: files dropped for loading, parsed, typed and stored as keyed tables.

Input is a DataFrame of files (``file_id``, ``file_name``, ``body``), one row
per file with the whole text.  Parsing stays inside the JVM: each body is
split into records and each record into fields by regular expressions, so
every file is parsed by the task that holds it and no row passes through
Python.

The CSV dialect: comma separator, ``"`` quotes a field that holds commas,
quotes (doubled) or line breaks; every record ends with LF or CRLF (the last one may lack it); the
first record is the header; an empty field is a missing value.

Type inference takes, per file and column, the first rule that holds for
every non-empty value: bigint, double (at least one value with a fraction),
boolean, date, timestamp (optionally zoned), interval (durations), string.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

# Field and record patterns of the dialect.
# Possessive quantifiers never step back, so a field or record of any size is read
# in one pass and without recursion.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|[^",\r\n]*+)'
_RECORD = rf'\G(?!\z){_FIELD}(?:,{_FIELD})*+(?:\r?\n|\r?\z)'
_FIELD_IN_RECORD = rf',({_QUOTED}|[^",]*+)'

# Value patterns of the inference rules, in the order they are tried.
BIGINT_TEXT = r"^-?[0-9]+\z"
DOUBLE_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
FRACTION_TEXT = r"^-?[0-9]+\.[0-9]+\z"
BOOLEAN_TEXT = r"^(?i)(true|false)\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:[0-9]{2})?\z"
INTERVAL_TEXT = r"^(([0-9]+) days?, )?([0-9]+):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?\z"


def parse_fields(files: DataFrame) -> DataFrame:
    """Every field of every record, header included: ``file_id, record_no, column_no, value``.

    ``record_no`` 0 is the header; data records count from 1.  ``value`` is
    the unquoted text, NULL when the field is empty.
    """
    # Parsing is CPU-bound and a few large bodies can arrive in one scan
    # partition, so the files are first spread over the cluster by file id.
    # The explicit partition count keeps adaptive execution from merging
    # them back into one task.
    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism, "file_id")
    split = spread.select("file_id", F.char_length("body").alias("size"),
                          F.regexp_extract_all("body", F.lit(_RECORD), 0).alias("records"))
    read = F.aggregate("records", F.lit(0), lambda n, record: n + F.char_length(record))
    whole = F.when(read == F.col("size"), F.col("records")).otherwise(F.raise_error(F.concat(
        F.lit("CSV file "), F.col("file_id").cast("string"), F.lit(" is malformed after character "), read.cast("string"))))
    records = split.select("file_id", F.posexplode(whole).alias("record_no", "record"))
    stripped = F.regexp_replace("record", r"\r?\n?\z", "")
    fields = records.select(
        "file_id", "record_no",
        F.posexplode(F.regexp_extract_all(F.concat(F.lit(","), stripped), F.lit(_FIELD_IN_RECORD), 1))
        .alias("pos", "raw"),
    )
    unquoted = F.when(F.col("raw").startswith('"'),
                      F.regexp_replace(F.expr("substring(raw, 2, length(raw) - 2)"), '""', '"')) \
        .otherwise(F.col("raw"))
    return fields.select("file_id", F.col("record_no").cast("int"), (F.col("pos") + 1).cast("int").alias("column_no"),
                         F.when(unquoted == "", F.lit(None)).otherwise(unquoted).alias("value"))


def headers(fields: DataFrame) -> DataFrame:
    """``file_id, column_no, column_name`` from each file's header record."""
    return fields.where(F.col("record_no") == 0).select(
        "file_id", "column_no", F.coalesce(F.col("value"), F.lit("")).alias("column_name"))


def parse_records(files: DataFrame, fields: DataFrame | None = None) -> DataFrame:
    """Long form of the data records: ``file_id, record_no, column_no, column_name, value``."""
    fields = parse_fields(files) if fields is None else fields
    data = fields.where(F.col("record_no") > 0)
    return data.join(headers(fields), ["file_id", "column_no"], "inner").select(
        "file_id", "record_no", "column_no", "column_name", "value")


def infer_types(files: DataFrame, fields: DataFrame | None = None, without_values: str | None = "string") -> DataFrame:
    """``file_id, column_no, column_name, column_type`` for every header column of every file.

    ``without_values`` is the type of columns that hold no value.
    """
    fields = parse_fields(files) if fields is None else fields
    long = fields.where(F.col("record_no") > 0)
    v = F.col("value")
    present = v.isNotNull()

    def all_match(pattern: str) -> Column:
        return F.coalesce(F.bool_and(F.when(present, v.rlike(pattern))), F.lit(False))

    ts_local = F.concat(F.regexp_extract(v, TIMESTAMP_TEXT, 1), F.lit(" "), F.regexp_extract(v, TIMESTAMP_TEXT, 2))
    stats = long.groupBy("file_id", "column_no").agg(
        F.count(v).alias("n"),
        all_match(BIGINT_TEXT).alias("is_bigint"),
        all_match(DOUBLE_TEXT).alias("is_number"),
        F.coalesce(F.bool_or(F.when(present, v.rlike(FRACTION_TEXT))), F.lit(False)).alias("has_fraction"),
        all_match(BOOLEAN_TEXT).alias("is_boolean"),
        F.coalesce(F.bool_and(F.when(present, v.rlike(DATE_TEXT) & v.try_cast("date").isNotNull())),
                   F.lit(False)).alias("is_date"),
        F.coalesce(F.bool_and(F.when(present, v.rlike(TIMESTAMP_TEXT)
                                     & ts_local.try_cast("timestamp_ntz").isNotNull())),
                   F.lit(False)).alias("is_timestamp"),
        all_match(INTERVAL_TEXT).alias("is_interval"),
    )
    kind = (F.when(F.col("n") == 0, F.lit(without_values).cast("string"))
            .when(F.col("is_bigint"), "bigint")
            .when(F.col("is_number") & F.col("has_fraction"), "double")
            .when(F.col("is_boolean"), "boolean")
            .when(F.col("is_date"), "date")
            .when(F.col("is_timestamp"), "timestamp")
            .when(F.col("is_interval"), "interval")
            .otherwise("string"))
    typed = stats.select("file_id", "column_no", kind.alias("column_type"))
    return headers(fields).join(typed, ["file_id", "column_no"], "left").select(
        "file_id", "column_no", "column_name", F.coalesce("column_type", F.lit(without_values).cast("string")).alias("column_type"))


# ------------------------------------------------------------ conversions
def utc_timestamp(text: Column) -> Column:
    """A date-time text with optional ``Z`` or ``+hh:mm`` offset, as zone-less UTC."""
    local = F.concat(F.regexp_extract(text, TIMESTAMP_TEXT, 1), F.lit(" "),
                     F.regexp_extract(text, TIMESTAMP_TEXT, 2)).try_cast("timestamp_ntz")
    zone = F.regexp_extract(text, TIMESTAMP_TEXT, 4)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")))
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    return F.when(text.rlike(TIMESTAMP_TEXT), shifted)


def duration_micros(text: Column) -> Column:
    """``[D day[s], ]H:MM:SS[.ffffff]`` as whole microseconds (short fractions padded on the right)."""
    days = F.coalesce(F.regexp_extract(text, INTERVAL_TEXT, 2).try_cast("bigint"), F.lit(0))
    hours = F.regexp_extract(text, INTERVAL_TEXT, 3).cast("bigint")
    minutes = F.regexp_extract(text, INTERVAL_TEXT, 4).cast("bigint")
    seconds = F.regexp_extract(text, INTERVAL_TEXT, 5).cast("bigint")
    fraction = F.rpad(F.regexp_extract(text, INTERVAL_TEXT, 7), 6, "0").cast("bigint")
    total = (((days * 24 + hours) * 60 + minutes) * 60 + seconds) * 1_000_000 + fraction
    return F.when(text.rlike(INTERVAL_TEXT), total)


def duration_interval(text: Column) -> Column:
    micros = duration_micros(text)
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), micros.cast("decimal(38,6)") / 1_000_000)


def convert(text: Column, column_type: str) -> Column:
    """The text value converted to an inferred or declared type; a text that doesn't fit stops the load."""
    if column_type == "string":
        return text
    misfit = F.raise_error(F.concat(F.lit(f"not a {column_type} in a seed: "), text))
    return F.when(text.isNotNull(), F.coalesce(_converted(text, column_type), misfit))


def _converted(text: Column, column_type: str) -> Column:
    """The value of ``text``, or NULL where it doesn't fit the type."""
    if column_type == "bigint":
        too_large = F.raise_error(F.concat(F.lit("integer beyond 64 bits in a seed: "), text))
        return F.when(text.rlike(BIGINT_TEXT), F.coalesce(text.try_cast("bigint"), too_large))
    if column_type == "double":
        return text.try_cast("double")
    if column_type == "boolean":
        return F.when(text.rlike(BOOLEAN_TEXT), F.lower(text) == "true")
    if column_type == "date":
        return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))
    if column_type == "timestamp":
        return F.coalesce(utc_timestamp(text), F.when(text.rlike(DATE_TEXT), text.try_cast("timestamp_ntz")))
    if column_type == "interval":
        return duration_interval(text)
    raise ValueError(f"unknown seed column type {column_type!r}")


def typed_table(long: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Wide typed rows ``file_id, record_no, <columns...>`` for files sharing one header.

    ``columns`` lists ``(name, type)`` in header order; the pivot is one
    grouped aggregate keyed by file and record.
    """
    picks = [F.max(F.when(F.col("column_no") == i + 1, F.col("value"))).alias(name)
             for i, (name, _) in enumerate(columns)]
    wide = long.groupBy("file_id", "record_no").agg(*picks)
    return wide.select("file_id", "record_no", *[convert(F.col(n), t).alias(n) for n, t in columns])


def column_layout(types: DataFrame, overrides: Mapping[str, str] | None = None) -> list[tuple[str, str]]:
    """The ``(name, type)`` list of files sharing a header, with declared overrides applied.

    ``types`` is the inference result for those files (a handful of rows per
    column); a column whose inferred type differs between files widens to
    string unless it is declared.
    """
    overrides = dict(overrides or {})
    rows = types.groupBy("column_no", "column_name").agg(F.collect_set("column_type").alias("types")) \
        .orderBy("column_no").collect()
    layout = []
    for r in rows:
        kinds = set(r["types"])
        inferred = kinds.pop() if len(kinds) == 1 else _widen(kinds)
        layout.append((r["column_name"], overrides.get(r["column_name"], inferred)))
    return layout


def _widen(kinds: set[str]) -> str:
    if kinds and kinds <= {"bigint", "double"}:
        return "double"
    if kinds and kinds <= {"date", "timestamp"}:
        return "timestamp"
    return "string"
