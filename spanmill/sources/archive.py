"""Archives of trace messages: text files with one JSON payload per line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, xxhash64

_LINE_SCHEMA = "payload string"


def write_archive(messages: DataFrame, folder: str) -> None:
    """Append the non-null payloads to an archive, replacing line breaks with spaces."""
    line = col("payload")
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit(" "))
    messages.filter(col("payload").isNotNull()).select(line).write.mode("append").text(
        folder
    )


@dataclass(frozen=True)
class ArchiveSource:
    """Reads each archive line as a message, using its hash as the ID and the file modification time as arrival time."""

    folder: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(spark.read.schema(_LINE_SCHEMA).text(self.folder))

    def stream(self, spark: SparkSession, paced: bool = True) -> DataFrame:
        reader = spark.readStream.schema(_LINE_SCHEMA)
        if paced and self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return self._messages(reader.text(self.folder))

    def _messages(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select(
            xxhash64("payload").alias("message_id"),
            col("_metadata.file_modification_time").alias("arrival_ts"),
            "payload",
        )
