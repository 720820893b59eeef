"""Landing directories for source system extracts."""

import re
import uuid
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.operators.grouping import union_by_name
from frostdock.sources.feeds import Feed
from frostdock.sources.files import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    HadoopDirectory,
    escape_glob_path,
)
from frostdock.sources.schemas import conform_to_schema, to_ddl

_ESCAPE_CODES = "00|25|2E|2F|3A|5F"
_EMPTY_NAME = "%00"


class LandingZone:
    """The landing files of one feed, stored at ``<root>/<feed>/<file name>``.

    A landing file is a single Parquet file or, for a large extract, a directory of part files. It
    must be published with an atomic rename. Entries that start with ``_`` or ``.`` are ignored.
    Any string is a valid file name: see ``encode_file_name``.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed) -> None:
        self.spark = spark
        self.feed = feed
        self._folder = HadoopDirectory(spark, f"{root}/{feed.name}")

    def file_names(self) -> list[str]:
        return sorted(map(name_from_disk, self._folder.names("[^_.]*")))

    def read(self, file_name: str) -> DataFrame:
        """Read a landing file and conform it to the feed's schema, tolerating schema drift."""
        encoded_name = encode_file_name(file_name)
        part_files = [
            f"{encoded_name}/{part}"
            for part in self._folder.names(f"{escape_glob_path(encoded_name)}/[^_.]*")
        ]
        return self._read_parts(part_files or [encoded_name])

    def watch(self) -> DataFrame:
        """Stream the source file path of each incoming row, for use with ``arrived_files``."""
        reader = self.spark.readStream.schema(to_ddl(self.feed.landing_layout))
        reader = reader.options(recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS)
        return reader.parquet(self._folder.path).select("_metadata.file_path")

    def arrived_files(self, batch_df: DataFrame) -> list[str]:
        """Return the landing file names in a micro-batch of ``watch()``, in ascending order."""
        relative_path = F.substring_index("file_path", f"/{self.feed.name}/", -1)
        names_df = batch_df.select(F.substring_index(relative_path, "/", 1)).distinct()
        return sorted(name_from_disk(unquote(row[0])) for row in names_df.collect())

    def deliver_file(self, df: DataFrame, file_name: str) -> None:
        """Write a DataFrame as one landing file."""
        staging_dir = f"_delivery-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder.path}/{staging_dir}")
        self._folder.rename(staging_dir, encode_file_name(file_name))

    def deliver(self, archive_df: DataFrame, name_column: str) -> list[str]:
        """Replay an archive as one landing file per ``name_column`` value and return the names."""
        staging_dir = f"_delivery-{uuid.uuid4().hex}"
        # The prefix prevents an empty name from being treated as a null partition value.
        prefixed_df = archive_df.withColumn(
            name_column, F.concat(F.lit("-"), name_column)
        )
        prefixed_df.write.partitionBy(name_column).parquet(
            f"{self._folder.path}/{staging_dir}"
        )
        partition_dirs = self._folder.names(f"{staging_dir}/{name_column}=*")
        dirs_by_name = {
            unquote(part.removeprefix(f"{name_column}=-")): part
            for part in partition_dirs
        }
        for name in sorted(dirs_by_name):
            self._folder.rename(
                f"{staging_dir}/{dirs_by_name[name]}", encode_file_name(name)
            )
        return sorted(dirs_by_name)

    def _read_parts(self, part_files: list[str]) -> DataFrame:
        """Read part files with schema merging, recursively halving the list if schemas conflict."""
        paths = [escape_glob_path(f"{self._folder.path}/{part}") for part in part_files]
        try:
            df = self.spark.read.option("mergeSchema", True).parquet(*paths)
        except Py4JJavaError as error:
            if len(part_files) == 1 or "CANNOT_MERGE" not in str(error):
                raise
            mid = len(part_files) // 2
            return union_by_name(
                self._read_parts(part_files[:mid]), self._read_parts(part_files[mid:])
            )
        return conform_to_schema(df, self.feed.landing_layout)


def encode_file_name(file_name: str) -> str:
    """Percent-encode hidden-file prefixes, path separators and colons (which Hadoop forbids)."""
    unsafe_pattern = rf"^[_.]|[/:]|%(?={_ESCAPE_CODES})"
    return (
        re.sub(unsafe_pattern, lambda match: f"%{ord(match[0]):02X}", file_name)
        or _EMPTY_NAME
    )


def name_from_disk(entry: str) -> str:
    escape_pattern = rf"^%(5F|2E)|%(2F|3A)|%25(?={_ESCAPE_CODES})"
    return (
        ""
        if entry == _EMPTY_NAME
        else re.sub(escape_pattern, lambda match: unquote(match[0]), entry)
    )
