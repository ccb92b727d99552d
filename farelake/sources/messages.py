"""The trip-message topic: subscribe, decode the positional CSV lines, and publish trips.

On a cluster the topic is read through Spark's ``kafka`` source. The same record layout
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``) stored as files can
be replayed through the file source, which is how the jobs run without a broker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.columns import parse_int_field, parse_offset_timestamp
from farelake.schemas import TOPIC_RECORD_SCHEMA, TRIP_COLUMNS, TRIP_FIELDS, TRIP_TEXT_DDL

# Options for turning trips into lines: values kept exactly, NULL written as nothing.
PUBLISH_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
}

# Options for splitting lines back into fields; must mirror the publishing options.
DECODE_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
}

# A double-quoted text, in which quotes are doubled. Possessive, so that its length needs no stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# The first 21 fields of a longer line, with the separator after them.
_ALL_FIELDS = rf"^(?:(?:{_QUOTED})?+[^,]*+,){{{len(TRIP_FIELDS)}}}"


def _file_stream_path(spark: SparkSession, path: str) -> str:
    """The path for the file stream source; a single file is named by an equivalent glob.

    The file source watches folders; a glob matching exactly one file lets it replay a
    table stored as one file.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        stripped = path.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def read_messages(
    spark: SparkSession,
    source: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
    stream: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records with columns key, value, topic, partition, offset, timestamp.

    ``source='kafka'`` subscribes through Spark's Kafka source with ``options`` such as
    ``kafka.bootstrap.servers`` and ``subscribe``. Any file format (``parquet``, ``json``...)
    replays records stored at ``path``. ``stream=False`` reads the same records as a batch.
    """
    opts = dict(options or {})
    if source == "kafka":
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**opts).load()
    if stream:
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).options(**opts)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.format(source).load(_file_stream_path(spark, path))
    return spark.read.schema(TOPIC_RECORD_SCHEMA).options(**opts).format(source).load(path)


def message_text(value: Column | str = "value") -> Column:
    """The record value as UTF-8 text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def split_fields(text: Column) -> Column:
    """The line's 21 fields as text, by position; quoted fields keep their commas."""
    # Spark's CSV parser fails beyond 20,480 columns, so a long line loses its surplus fields first.
    wanted = F.nullif(F.regexp_extract(text, _ALL_FIELDS, 0), F.lit(""))
    line = F.when(F.length(text) > 20_000, F.coalesce(wanted, text)).otherwise(text)
    return F.from_csv(line, TRIP_TEXT_DDL, DECODE_CSV_OPTIONS)


def field_count(text: Column) -> Column:
    """Number of fields in a line, counting only commas outside double quotes."""
    unquoted = F.regexp_replace(text, f"(?<![^,]){_QUOTED}", "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def typed_field(name: str, dtype: T.DataType, raw: Column) -> Column:
    """A message field converted to its trip type; text that does not parse is NULL."""
    if isinstance(dtype, T.IntegerType):
        return parse_int_field(raw).alias(name)
    if isinstance(dtype, T.TimestampType):
        return parse_offset_timestamp(raw).alias(name)
    return raw.alias(name)


def decode_messages(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed trip rows from topic records, one per record, batch or streaming.

    Field i of the line fills the i-th trip field; missing fields are NULL and surplus
    fields are ignored. Ids, durations and distances are INT, the four times are instants
    parsed from local time with offset, the rest stay text (the text ``NULL`` included). A
    field that does not parse is NULL on its own; an empty value gives all NULL. The broker
    time is kept as ``broker_timestamp`` next to ``keep``.
    """
    parts = records.select(
        *[F.col(c) for c in keep],
        F.col("timestamp").alias("broker_timestamp"),
        split_fields(message_text("value")).alias("f"),
    )
    return parts.select(
        *keep,
        "broker_timestamp",
        *[typed_field(name, dtype, F.col("f").getField(name)) for name, dtype in TRIP_FIELDS],
    )


def encode_trips(trips: DataFrame) -> DataFrame:
    """One headerless CSV line per trip, its 21 fields in wire order, in column ``value``.

    Empty text is written as nothing, and a field with a comma or quote is quoted, so
    :func:`decode_messages` gives back the same field texts.
    """
    fields = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in TRIP_COLUMNS]
    return trips.select(F.to_csv(F.struct(*fields), PUBLISH_CSV_OPTIONS).alias("value"))


def publish_messages(
    trips: DataFrame,
    sink: str = "kafka",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Write each trip as one keyless message; the write runs on the executors.

    ``sink='kafka'`` needs ``options`` with ``kafka.bootstrap.servers`` and ``topic``.
    ``sink='text'`` (or another file format) writes the lines to ``path`` instead.
    """
    lines = encode_trips(trips)
    if sink == "kafka":
        lines.select(F.lit(None).cast("binary").alias("key"), F.col("value")).write.format("kafka").options(
            **(options or {})
        ).save()
    elif sink == "text":
        lines.write.mode("overwrite").text(path)
    else:
        lines.write.mode("overwrite").format(sink).options(**(options or {})).save(path)


@dataclass
class Topic:
    """The trip topic: a Kafka topic with its connection ``options``, or a folder of published records."""

    name: str = "flight-segments"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, trips: DataFrame) -> None:
        """Write each trip as one message. A folder's earlier records are replaced, a topic's stay."""
        if self.path:
            publish_messages(trips, "parquet", self.path)
        else:
            publish_messages(trips, options={**self.options, "topic": self.name})

    def subscribe(self, spark: SparkSession, stream: bool = True) -> DataFrame:
        """The topic's records from the first one that it still holds, as a stream or a batch."""
        if self.path:
            return read_messages(spark, "parquet", self.path, stream=stream)
        return read_messages(spark, options={"startingOffsets": "earliest", **self.options, "subscribe": self.name}, stream=stream)


def configured_topic(spark: SparkSession) -> Topic | None:
    """The Kafka topic that the session names, if any.

    ``spark.farelake.topic.servers`` lists the brokers, ``spark.farelake.topic.name`` the topic.
    """
    servers = spark.conf.get("spark.farelake.topic.servers", None)
    name = spark.conf.get("spark.farelake.topic.name", Topic.name)
    return Topic(name, options={"kafka.bootstrap.servers": servers}) if servers else None
