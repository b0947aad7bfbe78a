"""Output folders on any Hadoop file system.

Output is never overwritten. It is written to a hidden staging folder and renamed on completion,
so readers never see partial output. To replace output, publish a higher version.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Folder:
    """A path and the Spark session whose Hadoop configuration is used to access it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._location.getName()

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._location)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system.getContentSummary(self._location).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under the folder that match a glob pattern."""
        matches = self._file_system.globStatus((self / pattern)._location) or []
        return [status.getPath().toString() for status in matches]

    def values_of(self, partition_key: str) -> list[str]:
        """Return the sorted partition values of the `partition_key=value` subfolders."""
        return sorted(
            path.rsplit("=", 1)[1] for path in self.glob(f"{partition_key}=*")
        )

    def numbers_of(self, partition_key: str) -> list[int]:
        """Return the partition values for `partition_key` as integers, in ascending order."""
        return sorted(map(int, self.values_of(partition_key)))

    def kept_until_exit(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._file_system.deleteOnExit(folder._location)
        return folder

    @contextmanager
    def temporary(self) -> Iterator["Folder"]:
        """Yield a new, uniquely named subfolder that is deleted when the block exits."""
        folder = (self / uuid.uuid4().hex).create()
        try:
            yield folder
        finally:
            folder.discard()

    def discard(self) -> None:
        """Delete the folder recursively. Only use this on folders that the caller created in the current run."""
        self._file_system.delete(self._location, True)

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging folder that is renamed to the subfolder `name` if the block succeeds."""
        staging = (self / f"_staging-{uuid.uuid4().hex}").create()
        yield staging
        staging.publish_as(self / name)

    def publish_as(self, target: "Folder") -> None:
        """Publish completed output by renaming it to `target`, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise FileExistsError(
                f"could not publish {target.path}: is another job writing there?"
            )

    def put(self, name: str, content: bytes) -> str:
        """Write a small file, which must not already exist, and return its fully qualified path."""
        qualified_path = self._file_system.makeQualified((self / name)._location)
        with closing(self._file_system.create(qualified_path, False)) as stream:
            stream.write(content)
        return qualified_path.toString()

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the folder as a Parquet table, with columns in `schema` order."""
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return (
            self.spark.read.schema(parsed_schema)
            .parquet(self.path)
            .select(*parsed_schema.names)
        )

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> "Folder":
        """Append a DataFrame to the folder as Parquet."""
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path)
        return self


@dataclass(frozen=True)
class VersionedFolder:
    """Versioned output stored in `version=N` subfolders. The highest version is the current one."""

    folder: Folder

    def numbers(self) -> list[int]:
        return self.folder.numbers_of("version")

    def current_number(self) -> int:
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return versions[-1]

    def version(self, number: int) -> Folder:
        return self.folder / f"version={number}"

    def current(self) -> Folder:
        return self.version(self.current_number())

    def current_table(self, name: str, default_df: DataFrame) -> DataFrame:
        """Read a table's current version using the schema of `default_df`, or return `default_df` if none exists."""
        return (
            (self.current() / name).read(default_df.schema)
            if self.numbers()
            else default_df
        )

    def publishing(self) -> AbstractContextManager[Folder]:
        """Yield a staging folder that becomes the current version if the block succeeds."""
        return self.folder.publishing(f"version={max(self.numbers(), default=0) + 1}")

    def publish(
        self, partition_by: Sequence[str] = (), **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Publish the named tables as a single version and return them, read back from storage."""
        with self.publishing() as staging:
            for name, df in tables.items():
                (staging / name).write(df, partition_by)
        current_folder = self.current()
        return {
            name: (current_folder / name).read(df.schema) for name, df in tables.items()
        }
