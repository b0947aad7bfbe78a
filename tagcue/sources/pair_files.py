"""Read and write pair files: one text file of `id,token` lines per token kind, with no header or quoting."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    rtrim,
    size,
    split,
    when,
)

from tagcue.kinds import ALL_KINDS, LOCATION, MENTION, TAG, WORD
from tagcue.sources.folders import Folder, VersionedFolder

# Pair file name for each token kind.
FILE_NAMES = {
    TAG: "user-ht.csv",
    WORD: "user-words.csv",
    MENTION: "user-friends.csv",
    LOCATION: "user-local.csv",
}

# Supported pair file layouts within a folder: plain file, batch job output and streaming output.
_PATH_LAYOUTS = ("{}", "file_name={}", "batch=*/file_name={}")


def to_lines(pairs: DataFrame) -> DataFrame:
    """Serialize `row_id, kind, token` rows to `file_name, line`."""
    return pairs.select(
        _map_values("kind", FILE_NAMES).alias("file_name"),
        concat_ws(",", "row_id", "token").alias("line"),
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Add `kind` and the field count `fields`, plus `row_id` and `token` for lines with exactly two fields.

    Trailing commas are ignored, so the line `id,` (a word that is empty after cleaning) has one field.
    """
    fields = split(rtrim("line", lit(",")), ",")
    is_valid = size(fields) == 2
    return lines.withColumns(
        {
            "kind": _map_values(
                "file_name", {file_name: kind for kind, file_name in FILE_NAMES.items()}
            ),
            "fields": size(fields),
            "row_id": when(is_valid, get(fields, 0)),
            "token": when(is_valid, get(fields, 1)),
        }
    )


def to_pairs(lines: DataFrame) -> DataFrame:
    """Parse valid lines into `row_id, kind, token`, keeping duplicates."""
    return (
        split_lines(lines).where(col("fields") == 2).select("row_id", "kind", "token")
    )


def append_lines(lines: DataFrame, folder: Folder) -> None:
    """Append lines to the pair files in a folder, writing all four in a single pass."""
    lines.select("file_name", "line").write.mode("append").partitionBy(
        "file_name"
    ).text(folder.path)


def read_lines(folder: Folder, kinds: Sequence[str] = ALL_KINDS) -> DataFrame:
    """Read the pair files in a folder as `file_name, line`. Missing files are treated as empty."""
    if not folder.exists():
        raise FileNotFoundError(f"no pair files at {folder.path}")

    def read_pair_file(file_name: str) -> DataFrame:
        paths = [
            path
            for layout in _PATH_LAYOUTS
            for path in folder.glob(layout.format(file_name))
        ]
        raw_lines = folder.spark.read.text(paths, recursiveFileLookup=True)
        return raw_lines.select(
            lit(file_name).alias("file_name"), col("value").alias("line")
        )

    return reduce(
        DataFrame.unionByName, (read_pair_file(FILE_NAMES[kind]) for kind in kinds)
    )


def pair_file_versions(base_folder: Folder) -> VersionedFolder:
    """Return the versioned folder of pair files under `base_folder`."""
    return VersionedFolder(base_folder / "pairs")


def restore_pair_files(lines: DataFrame, base_folder: Folder) -> Folder:
    """Publish `file_name, line` rows as the current version of the pair files and return its folder."""
    versions = pair_file_versions(base_folder)
    with versions.publishing() as staging_folder:
        append_lines(lines, staging_folder)
    return versions.current()


def _map_values(column: str, mapping: Mapping[str, str]) -> Column:
    return coalesce(*(when(col(column) == old, new) for old, new in mapping.items()))
