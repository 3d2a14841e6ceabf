"""Raw export lines to typed log rows: parse, type, quarantine, report new keys,
and count data-quality expectations.

Every step is a column expression on the line (no Python on executors), so the
same functions serve batch reads and streaming micro-batches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.config import DEFAULT_AS_OF, SEVERITY_LEVELS
from logscope.functions import truthy, ts_lit
from logscope.schema import LOG_COLUMNS, LOG_FIELDS

KNOWN_KEYS = [k for k, _, _ in LOG_FIELDS]
# All 22 fields read as raw JSON text; typing happens afterwards.
RAW_SCHEMA = ", ".join(f"`{k}` string" for k in KNOWN_KEYS)

ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
PLAIN_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
INTEGER_TEXT = r"^-?\d+$"
NUMERIC_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def trimmed_line(col: str = "line") -> Column:
    """The line without surrounding white space and a leading byte-order mark."""
    return F.regexp_replace(F.col(col), r"(?U)^[\s\x{FEFF}]+|(?U)\s+$", "")


def is_json_value(text: Column) -> Column:
    """True when the whole text is one JSON value. Spark's parser stops after the first value, so
    the text is parsed as a member of an object: anything after the value breaks that object."""
    inside = F.concat(F.lit('{"v":'), text, F.lit(',"_end":1}'))
    return F.try_parse_json(inside).isNotNull() & F.coalesce(F.json_object_keys(inside) == F.array(F.lit("v"), F.lit("_end")), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object."""
    return is_json_value(text) & F.json_object_keys(text).isNotNull()


def parse_time(text: Column) -> Column:
    """ISO-8601 with ``Z`` or an offset, or ``yyyy-MM-dd HH:mm:ss`` read as UTC; else NULL."""
    iso = F.when(text.rlike(ISO_TIME), text)
    plain = F.when(text.rlike(PLAIN_TIME), F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")))
    return F.coalesce(iso, plain).try_cast("timestamp")


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return parse_time(raw)
    if isinstance(dtype, T.IntegerType):
        return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return F.when(raw.rlike(NUMERIC_TEXT), raw.try_cast("double"))
    return raw


def normalize_landing(landing: DataFrame, now: datetime = DEFAULT_AS_OF, keep_position: bool = True) -> DataFrame:
    """Typed log rows, one per line that is a JSON object; other lines give none.

    camelCase keys map to snake_case columns (exact key names); a missing key
    or JSON null gives NULL, a missing or unreadable ingest time becomes
    ``now``, and ``log_date`` is the UTC date of the ingest time.
    """
    text = trimmed_line()
    parsed = (landing.withColumn("_t", text).filter(is_json_object(F.col("_t")))
              .withColumn("_r", F.from_json(F.col("_t"), RAW_SCHEMA)))
    cols = []
    for key, name, dtype in LOG_FIELDS:
        c = _typed(F.col(f"_r.`{key}`"), dtype)
        if name == "ingest_timestamp":
            c = F.coalesce(c, ts_lit(now))
        cols.append(c.alias(name))
    out = parsed.select(*(["file_path", "line_number"] if keep_position else []), *cols)
    return out.withColumn("log_date", F.to_date(F.to_utc_timestamp("ingest_timestamp", F.current_timezone())))


def quarantine_landing_lines(landing: DataFrame) -> DataFrame:
    """Lines that cannot become log rows, with the reason: empty, not_object or malformed."""
    text = trimmed_line()
    df = landing.withColumn("_t", text)
    reason = (F.when(F.col("_t") == "", F.lit("empty"))
              .when(is_json_value(F.col("_t")), F.lit("not_object"))
              .otherwise(F.lit("malformed")))
    return (df.filter(~is_json_object(F.col("_t")))
            .select("file_path", "line_number", "arrived_at", "line", reason.alias("reason")))


def landed_objects(landing: DataFrame) -> DataFrame:
    """Lines that are JSON objects as ``file_path, line_number, arrived_at, record``, with every key they hold.
    Of a key repeated within an object the last value counts."""
    return landing.withColumn("_t", trimmed_line()).filter(is_json_object(F.col("_t"))).select(
        "file_path", "line_number", "arrived_at", F.parse_json("_t").alias("record"))


def _entries(objects: DataFrame) -> DataFrame:
    """One row per object and top-level key: ``arrived_at, key_name, type`` (the value's type as Spark names it)."""
    return objects.select("arrived_at", F.explode(F.col("record").cast("map<string,variant>")).alias("key_name", "value")).select(
        "arrived_at", "key_name", F.coalesce(F.schema_of_variant("value"), F.lit("VOID")).alias("type"))


def landing_new_keys(landing: DataFrame, known: list[str] | None = None) -> DataFrame:
    """Top-level keys the typed schema does not know (exact names), with line counts,
    first arrival and the kinds of values seen."""
    known = KNOWN_KEYS if known is None else known
    t = F.col("type")
    kind = (F.when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array").when(t == "VOID", "null")
            .when(t == "STRING", "string").when(t == "BOOLEAN", "boolean").otherwise("number"))
    return _entries(landed_objects(landing)).filter(~F.col("key_name").isin(*known)).groupBy("key_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("arrived_at").alias("first_arrived_at"),
        F.sort_array(F.collect_set(kind)).alias("value_kinds"))


# Every type that values of a key may have is one bit, so schemas of different loads merge by "or".
TYPE_BITS = {"boolean": 1, "array": 2, "struct": 4, "string": 8, "bigint": 16, "double": 32}
KEY_SCHEMA = T.StructType([T.StructField("key_name", T.StringType()), T.StructField("types", T.IntegerType()),
                           T.StructField("first_arrived_at", T.TimestampType())])


def key_types(objects: DataFrame) -> DataFrame:
    """``key_name, types, first_arrived_at``: the types seen for every top-level key, as bits. NULL values have none."""
    t = F.col("type")
    name = (F.when(t.startswith("OBJECT"), "struct").when(t.startswith("ARRAY"), "array").when(t.isin("STRING", "BOOLEAN", "BIGINT"), F.lower(t))
            .when(t != "VOID", "double"))
    bits = F.coalesce(*[F.when(name == k, F.lit(bit)) for k, bit in TYPE_BITS.items()], F.lit(0))
    return _entries(objects).groupBy("key_name").agg(F.bit_or(bits).alias("types"), F.min("arrived_at").alias("first_arrived_at"))


def merge_key_types(keys: DataFrame) -> DataFrame:
    """The schema that follows from the ``key_types`` of any number of loads: ``key_name, data_type, first_arrived_at``.

    A key keeps the one type all its values have; whole and other numbers together are ``double``. Values of different
    kinds, or none but NULL, make it a ``string``.
    """
    merged = keys.groupBy("key_name").agg(F.bit_or("types").alias("types"), F.min("first_arrived_at").alias("first_arrived_at"))
    numbers = TYPE_BITS["bigint"] | TYPE_BITS["double"]
    data_type = F.coalesce(*[F.when(F.col("types") == bit, F.lit(k)) for k, bit in TYPE_BITS.items()],
                           F.when(F.col("types") == numbers, F.lit("double")), F.lit("string"))
    return merged.select("key_name", data_type.alias("data_type"), "first_arrived_at")


# Expectations ------------------------------------------------------------------------

def expectation_rules() -> list[tuple[str, str, Column]]:
    """The ingest job's data-quality rules; a NULL result counts as broken."""
    return [
        ("valid_service", "warn", F.col("service").isNotNull()),
        ("valid_severity", "warn", F.col("severity").isin(*SEVERITY_LEVELS)),
        ("valid_ingest_timestamp", "drop", F.col("ingest_timestamp").isNotNull()),
    ]


def expectation_report(logs: DataFrame, rules: list[tuple[str, str, Column]] | None = None) -> DataFrame:
    """Violations per rule in one scan, without removing any row."""
    rules = expectation_rules() if rules is None else rules
    agg = logs.agg(F.count(F.lit(1)).alias("total_rows"),
                   *[F.count_if(~truthy(cond)).alias(f"v{i}") for i, (_, _, cond) in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(name).alias("rule_name"), F.lit(action).alias("action"),
                              F.col(f"v{i}").alias("violations")) for i, (name, action, _) in enumerate(rules)])
    return agg.select(F.inline(rows), "total_rows").select(
        "rule_name", "action", F.col("violations").cast("bigint"), F.col("total_rows").cast("bigint"))


EXPECTATION_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("arrived_at", T.TimestampType()), T.StructField("rule_name", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("violations", T.LongType()), T.StructField("rows_checked", T.LongType())])


def file_expectations(lines: DataFrame, rows: DataFrame, rules: list[tuple[str, str, Column]] | None = None) -> DataFrame:
    """Violations per export file and rule, files without any usable line included.

    ``rows`` are the typed rows of ``lines`` with their ``file_path``.
    """
    rules = expectation_rules() if rules is None else rules
    files = lines.select("file_path", "arrived_at", F.lit(0).alias("rows"), *[F.lit(0).alias(name) for name, _, _ in rules])
    checked = rows.select("file_path", F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(1).alias("rows"),
                          *[(~truthy(cond)).cast("int").alias(name) for name, _, cond in rules])
    counts = files.unionByName(checked).groupBy("file_path").agg(
        F.min("arrived_at").alias("arrived_at"), F.sum("rows").alias("rows_checked"), *[F.sum(name).alias(name) for name, _, _ in rules])
    broken = F.array(*[F.struct(F.lit(name).alias("rule_name"), F.lit(action).alias("action"), F.col(name).alias("violations")) for name, action, _ in rules])
    return counts.select("file_path", "arrived_at", F.inline(broken), "rows_checked")


def merge_expectations(counts: DataFrame) -> DataFrame:
    """One row per file and rule from the ``file_expectations`` of any number of loads."""
    return counts.groupBy("file_path", "rule_name", "action").agg(
        F.min("arrived_at").alias("arrived_at"), F.sum("violations").alias("violations"), F.sum("rows_checked").alias("rows_checked")).select(
        *EXPECTATION_SCHEMA.fieldNames())


def enforce_expectations(logs: DataFrame, rules: list[tuple[str, str, Column]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into those kept and those a ``drop`` rule rejects."""
    rules = expectation_rules() if rules is None else rules
    keep = F.lit(True)
    for _, action, cond in rules:
        if action == "drop":
            keep = keep & truthy(cond)
    return logs.filter(keep).select(*LOG_COLUMNS), logs.filter(~keep).select(*LOG_COLUMNS)
