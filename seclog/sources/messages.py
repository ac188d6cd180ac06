"""Feed messages: reading topics and decoding JSON values with explicit schemas.

Messages are ``(msg_id, topic, ts, value)`` rows, whether they come from the
archived message log, a Kafka topic or a directory of files. Decoding is
``from_json`` against one declared schema per topic, so it runs in the JVM
and behaves the same in a batch job and in a streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import (ALERT_FIELDS, ALERT_TOPICS, IDS_FIELDS, LOGIN_FIELDS, TOPIC_FIELDS,
                       TOPICS, WEB_FIELDS)

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}
# Exact number text accepted for numeric fields.
INT_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def read_feed_topics(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Messages of the chosen topics (default all six), value kept as text."""
    wanted = topics or TOPICS
    return messages.filter(F.col("topic").isin(list(wanted))).select("msg_id", "topic", "value")


def topic_stream(spark: SparkSession, topics: list[str], source: str = "kafka",
                 options: dict[str, str] | None = None, path: str | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """A streaming DataFrame of ``(msg_id, topic, ts, value)`` for the chosen topics.

    ``source="kafka"`` subscribes to the topics (``options`` carries the
    broker settings; the Kafka connector must be on the classpath) and maps
    partition/offset to a message id. Any file format that Spark streams
    (``parquet``, ``json``...) reads an archived or landed message log from
    ``path`` instead.
    """
    opts = dict(options or {})
    if source == "kafka":
        raw = (spark.readStream.format("kafka").option("subscribe", ",".join(topics))
               .options(**opts).load())
        return raw.select(
            (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
            "topic", F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value"))
    reader = spark.readStream.format(source).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    stream = reader.load(path)
    return stream.filter(F.col("topic").isin(list(topics))).select("msg_id", "topic", "ts", "value")


def _is_object_text(value: Column) -> Column:
    """Is the text one JSON object with nothing after it?

    JSON functions stop reading at the end of the first value. Inside an array and
    inside an object, whatever follows that value breaks one of the two.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    field = F.json_object_keys(F.concat(F.lit('{"v":'), value, F.lit("}"))) == F.array(F.lit("v"))
    return value.rlike(r"(?s)^\s*\{.*\}\s*\z") & F.coalesce(alone & field, F.lit(False))


def _typed_field(j: Column, name: str, dtype: T.DataType) -> Column:
    raw = j.getField(name)
    if isinstance(dtype, T.IntegerType):
        return F.when(raw.rlike(INT_TEXT), raw.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return F.when(raw.rlike(NUMBER_TEXT), raw.try_cast("double"))
    return raw


def parse_fields(messages: DataFrame, fields: list[tuple[str, T.DataType]],
                 keep: list | None = None, alt_names: dict[str, str] | None = None) -> DataFrame:
    """Parse ``value`` into typed columns plus ``_decoded`` (is it one JSON object?).

    Field names match case-sensitively; string fields keep the text as sent;
    numeric fields take a number, or text that reads exactly as one, else
    NULL; missing fields are NULL and extra fields are dropped. ``alt_names``
    maps a field to a second spelling used when the first is absent.
    """
    alt_names = alt_names or {}
    names = [n for n, _ in fields] + [a for a in alt_names.values()]
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names]
                          + [T.StructField(_CORRUPT, T.StringType(), True)])
    # Fields are addressed by position: two spellings that differ only in case
    # would be ambiguous to a case-insensitive analyzer.
    positional = T.StructType([T.StructField(f"f{i}", T.StringType(), True)
                               for i in range(len(schema.fields))])
    j = F.from_json("value", schema, _JSON_OPTIONS).cast(positional)
    slot = {n: f"f{i}" for i, n in enumerate(names)}
    corrupt = f"f{len(names)}"
    keep = keep or ["msg_id"]
    parsed = messages.select(*keep, j.alias("_j"), "value")
    keep_names = parsed.columns[:len(keep)]
    ok = (F.col("_j").isNotNull() & F.col(f"_j.{corrupt}").isNull()
          & _is_object_text(F.col("value")))
    cols = []
    for name, dtype in fields:
        c = _typed_field(F.col("_j"), slot[name], dtype)
        if name in alt_names:
            sent = F.array_contains(F.json_object_keys("value"), name)
            c = F.when(sent, c).otherwise(_typed_field(F.col("_j"), slot[alt_names[name]], dtype))
        cols.append(F.when(ok, c).alias(name))
    return parsed.select(*keep_names, *cols, F.coalesce(ok, F.lit(False)).alias("_decoded"))


def decode_json(messages: DataFrame, fields: list[tuple[str, T.DataType]],
                keep: list | None = None, alt_names: dict[str, str] | None = None) -> DataFrame:
    """Decode ``value`` into typed columns (see :func:`parse_fields`). Values
    that are not one JSON object give no row (see :func:`quarantine`)."""
    parsed = parse_fields(messages, fields, keep, alt_names)
    return parsed.filter(F.col("_decoded")).drop("_decoded")


def decode_web(messages: DataFrame) -> DataFrame:
    """Web-request messages (topic ``webmiddle``) as typed rows."""
    return decode_json(messages.filter(F.col("topic") == "webmiddle"), WEB_FIELDS)


def decode_logins(messages: DataFrame) -> DataFrame:
    """Login messages (topic ``windowslogin``) as typed rows."""
    return decode_json(messages.filter(F.col("topic") == "windowslogin"), LOGIN_FIELDS)


def decode_ids(messages: DataFrame) -> DataFrame:
    """IDS alert messages (topic ``netstdsonline``); the subcategory field may be
    spelled ``subCategory`` or ``subcategory``."""
    return decode_json(messages.filter(F.col("topic") == "netstdsonline"), IDS_FIELDS,
                       alt_names={"subCategory": "subcategory"})


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Virus, CVE and attachment messages; ``feed`` is the message topic."""
    return decode_json(messages.filter(F.col("topic").isin(ALERT_TOPICS)), ALERT_FIELDS,
                       keep=["msg_id", F.col("topic").alias("feed")])


def quarantine(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Messages that cannot be decoded, with the reason.

    ``topic``: not one of the known topics; ``null``: no value; ``empty``:
    blank value; ``malformed``: anything else that is not one complete JSON
    object.
    """
    known = list(topics or TOPIC_FIELDS)
    schema = T.StructType([T.StructField(_CORRUPT, T.StringType(), True)])
    j = F.from_json("value", schema, _JSON_OPTIONS)
    v = F.col("value")
    decodes = j.isNotNull() & j.getField(_CORRUPT).isNull() & _is_object_text(v)
    reason = (F.when(~F.col("topic").isin(known) | F.col("topic").isNull(), F.lit("topic"))
              .when(v.isNull(), F.lit("null"))
              .when(v.rlike(r"^\s*$"), F.lit("empty"))
              .when(~decodes, F.lit("malformed")))
    return (messages.select("msg_id", "topic", "ts", "value", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
