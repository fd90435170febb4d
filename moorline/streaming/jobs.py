"""Streaming jobs that load report files into tables with exactly-once semantics."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moorline import schemas
from moorline.functions.times import is_in_days
from moorline.operators.boxes import PortAreas, filter_near_ports
from moorline.plans.landing import landed_table
from moorline.plans.refresh import CallTable
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import LANDED_REPORTS
from moorline.sources.scratch import scratch_scope
from moorline.sources.tables import COMPRESSION, distinct_days

_FILE_DATE = r"""coalesce(
    file_date,
    try_cast(regexp_extract(_metadata.file_path, r'.*(\d{4}-\d{2}-\d{2})') AS DATE),
    raise_error('no file_date column and no YYYY-MM-DD in the path: ' || _metadata.file_path)
)"""


def read_report_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream report files from a directory or glob, oldest file first.

    If ``file_date`` is missing, as in the publisher's raw files, it defaults to the last date in
    the file path. If the path has no date either, the stream fails with an error naming the file.
    """
    reader = spark.readStream.schema(schemas.REPORTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).selectExpr(
        *schemas.DAILY_FILE.names, f"{_FILE_DATE} AS file_date"
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``.

    A job started on a previously used root resumes from its checkpoint.
    """

    def __init__(
        self, root: str, ports: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = ports.sparkSession
        self.root = root
        self.ports = ports
        self.rules = rules

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _writer(self, reports: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the job's sink."""

    def start(self, reports: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self._writer(reports).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, reports: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start(reports, availableNow=True).awaitTermination()
        return self.result()

    def replay(self, reports: DataFrame, num_chunks: int = 3) -> DataFrame:
        """Replay archived reports in ``file_date`` order, in at most ``num_chunks`` chunks.

        The job stops after each chunk and resumes from its checkpoint for the next.
        """
        input_dir = f"{self.root}/inbox"
        days = distinct_days(reports, "file_date")
        chunk_size = math.ceil(len(days) / num_chunks) or 1
        for offset in range(0, len(days), chunk_size):
            chunk_df = reports.filter(
                is_in_days("file_date", days[offset : offset + chunk_size])
            )
            chunk_df.write.parquet(input_dir, mode="append")
            self.start(
                read_report_stream(self.spark, input_dir), availableNow=True
            ).awaitTermination()
        return self.result()


class LandingStream(StreamJob):
    """Appends near-port reports to their ``file_date`` partition, regardless of lateness.

    The file sink's commit log hides a batch from readers until it is fully written.
    """

    def result(self) -> DataFrame:
        return self.spark.read.schema(schemas.REPORTS).parquet(
            f"{self.root}/{LANDED_REPORTS}"
        )

    def _writer(self, reports: DataFrame) -> DataStreamWriter:
        near_port_df = filter_near_ports(
            reports, PortAreas.around(self.ports, self.rules)
        )
        writer = near_port_df.writeStream.format("parquet").partitionBy("file_date")
        return writer.options(
            path=f"{self.root}/{LANDED_REPORTS}", compression=COMPRESSION
        )


class UpsertJob(StreamJob):
    """Base class for jobs whose micro-batches can update previously written rows."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, as any failure causes a retry."""

    def _writer(self, reports: DataFrame) -> DataStreamWriter:
        return reports.writeStream.foreachBatch(self._absorb_in_scope)

    def _absorb_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.absorb(batch_df, batch_id)


class CallStream(UpsertJob):
    """Incrementally updates the port call table to match a full rebuild from all reports so far."""

    def __init__(
        self, root: str, ports: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(root, ports, rules)
        self._areas = PortAreas.around(ports, rules)
        self._landed = landed_table(self.spark, f"{root}/{LANDED_REPORTS}")
        self._calls = CallTable(root, ports, rules)

    def result(self) -> DataFrame:
        return self._calls.read()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_days = self._landed.add_batch(
            filter_near_ports(batch_df, self._areas), batch_id
        )
        self._calls.refresh(self._landed, affected_days)
