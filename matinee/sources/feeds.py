"""Streaming feeds in any format: readers with declared schemas and a micro-batch writer."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.sources.endpoints import Endpoint
from matinee.sources.files import Location
from matinee.sources.store import Store
from matinee.tables import Table

_WRITER_MARKER = "_writer"


def read_feed(
    store: Store, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files as they arrive in ``store``, oldest file first."""
    rate_limit = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return read_stream(
        store.spark,
        Endpoint(table.format, {"path": store.plain_path(table)} | rate_limit),
        table,
    )


def read_stream(spark: SparkSession, source: Endpoint, table: Table) -> DataFrame:
    """Stream a table's rows from any source. Kafka requires the Spark connector on the classpath.

    Row order within a micro-batch is irrelevant, since every job orders rows by their column values.
    """
    options = source.settings(table)
    path = options.pop("path", None)
    reader = spark.readStream.format(source.format).options(**options)
    if source.format == "kafka":
        return from_kafka_records(reader.option("includeHeaders", True).load(), table)
    if path and Location(spark, path).is_file():
        # The file source only accepts a directory or a glob, so express a single file as a glob.
        directory, _, filename = path.rpartition("/")
        path = f"{directory}/{{{filename}}}"
    return reader.schema(table.schema).load(path, recursiveFileLookup=True)


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Serialize rows as Kafka records, with ``seq`` in a header.

    A single payload column is used as the value directly; multiple columns are encoded as JSON.
    """
    columns = df.drop("seq").columns
    value = F.col(columns[0]) if len(columns) == 1 else F.to_json(F.struct(*columns))
    header = F.struct(
        F.lit("seq").alias("key"),
        F.col("seq").cast("string").cast("binary").alias("value"),
    )
    return df.select(value.alias("value"), F.array(header).alias("headers"))


def from_kafka_records(records: DataFrame, table: Table) -> DataFrame:
    """Deserialize Kafka records into table rows; the inverse of ``to_kafka_records``.

    Without a header, ``seq`` is derived from the offset and partition, so it is unique and increases per partition.
    """
    header_seq = F.get(F.filter("headers", lambda header: header["key"] == "seq"), 0)[
        "value"
    ].cast("string")
    seq = F.coalesce(
        header_seq.try_cast("bigint"), F.shiftleft("offset", 16) + F.col("partition")
    ).alias("seq")
    value_schema = StructType(
        [field for field in StructType.fromDDL(table.schema) if field.name != "seq"]
    )
    value = F.col("value").cast("string")
    row = (
        F.struct(value.alias(value_schema[0].name))
        if len(value_schema) == 1
        else F.from_json(value, value_schema)
    )
    return records.select(seq, row.alias("row")).select("seq", "row.*")


class FeedWriter:
    """Appends micro-batches from a single writer, identified by ``writer_id``, to a feed.

    Writes to a directory are atomic and idempotent per batch, and a directory that holds other data is rejected.
    Other sinks are at-least-once: a batch may be redelivered after a failure, with the same ``seq`` values.
    """

    def __init__(
        self, spark: SparkSession, sink: Endpoint, table: Table, writer_id: str
    ):
        self._format = sink.format
        self._options = sink.settings(table)
        self._path = self._options.pop("path", None)
        if self._path:
            self._folder = Location(spark, self._path)
            if not self._folder.is_file() and not self._folder.names("[^_]*"):
                self._folder.create_text(_WRITER_MARKER, writer_id)
            if (
                not self._folder.contains(_WRITER_MARKER)
                or self._folder.read_text(_WRITER_MARKER) != writer_id
            ):
                raise FileExistsError(
                    f"{self._path} holds another feed; give this job a folder of its own."
                )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the sink."""
        writer = (to_kafka_records(df) if self._format == "kafka" else df).write.format(
            self._format
        )
        writer = writer.options(**self._options)
        if not self._path:
            writer.mode("append").save()
        elif not self._folder.contains(batch_dir := f"batch-{batch_id:012d}"):
            staging_dir = f"_draft-{uuid4().hex}"
            writer.save(f"{self._path}/{staging_dir}")
            self._folder.publish(staging_dir, batch_dir)
