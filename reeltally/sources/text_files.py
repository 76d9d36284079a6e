"""Read text files as one row per file or per line. Invalid UTF-8 bytes become U+FFFD and never fail a read."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.reshape import union_by_name
from reeltally.schemas import Table
from reeltally.sources import files
from reeltally.sources.tables import create_empty_df

# `file` is the path relative to the folder. `modified_at` is in UTC, and is null for empty files.
TEXTS = Table(
    "texts", {"file": "string", "modified_at": "timestamp_ntz", "text": "string"}
)

# A file is treated as JSON Lines if its name or its parent folder's name ends in `.jsonl`.
_JSONL_PATTERN = r"\.jsonl(/[^/]*)?$"
_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(//[^/]*)?"


@dataclass(frozen=True)
class TextFolder:
    """Recursive text file reader for a folder, which need not exist. Names starting with `_` or `.` are skipped."""

    spark: SparkSession
    path: str

    def whole_files(self) -> DataFrame:
        """Return one `TEXTS` row per file, including empty files and excluding JSON Lines files."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, TEXTS)
        scan_df = self._scan("binaryFile")
        texts_df = self._texts(
            scan_df.filter(~F.col("_metadata.file_path").rlike(_JSONL_PATTERN)),
            "content",
        )
        # Spark lists empty files but returns no rows for them.
        file_uris = pa.array(
            [uri for uri in scan_df.inputFiles() if not re.search(_JSONL_PATTERN, uri)],
            pa.string(),
        )
        paths_df = self.spark.createDataFrame(pa.table({"uri": file_uris})).select(
            self._within(F.col("uri")).alias("file")
        )
        return union_by_name(
            [
                texts_df,
                paths_df.join(texts_df, "file", "left_anti").withColumn(
                    "text", F.lit("")
                ),
            ]
        )

    def lines(self) -> DataFrame:
        """Return one `TEXTS` row per non-blank line in the JSON Lines files."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, TEXTS)
        scan_df = self._scan("text").filter(
            F.col("_metadata.file_path").rlike(_JSONL_PATTERN)
        )
        return self._texts(scan_df.filter(F.trim("value") != ""), "value")

    def _scan(self, file_format: str) -> DataFrame:
        return (
            self.spark.read.format(file_format)
            .option("recursiveFileLookup", True)
            .load(self.path)
        )

    def _texts(self, scan_df: DataFrame, content_col: str) -> DataFrame:
        epoch_offset = (
            "make_dt_interval(0, 0, 0, unix_seconds(_metadata.file_modification_time))"
        )
        return scan_df.select(
            self._within(F.col("_metadata.file_path")).alias("file"),
            F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {epoch_offset}").alias("modified_at"),
            F.make_valid_utf8(F.col(content_col).cast("string")).alias("text"),
        )

    def _within(self, uri: Column) -> Column:
        root = re.sub(
            _SCHEME_AND_HOST_PATTERN,
            "",
            files.get_qualified_path(self.spark, self.path),
        )
        return F.substr(
            percent_decode(F.regexp_replace(uri, _SCHEME_AND_HOST_PATTERN, "")),
            F.lit(len(root) + 2),
        )


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes, preserving plus signs. Return the text unchanged if any escape is malformed."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def write_whole_files(df: DataFrame, folder: str) -> None:
    """Write each row's `text` verbatim to the file given by its `name`. Task retries are idempotent.

    Spark's writers append a newline to every row, so the tasks write through Arrow's file systems instead.
    """
    files.make_folder(df.sparkSession, folder)
    uri = quote(files.get_qualified_path(df.sparkSession, folder), safe="/:@").replace(
        "s3a://", "s3://", 1
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(batch["name"].to_pylist(), batch["text"]):
                with file_system.open_output_stream(
                    f"{path}/{name}", compression=None
                ) as file:
                    file.write(text.as_buffer())
            yield batch.select(["name"])

    df.select("name", "text").mapInArrow(write_partition, "name string").write.format(
        "noop"
    ).mode("append").save()
