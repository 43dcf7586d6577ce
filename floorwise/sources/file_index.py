"""A data-skipping index that prunes the files of a plain Parquet table by calculation id.

Values arrive one calculation at a time, so most files in a long history contain no current
calculation. Parquet min/max statistics cannot prune them because calculation ids are random. The
index lists the calculations in each file, scanning only that column. It is updated incrementally,
with one part per batch of unindexed files, so only the new files are read after an upload.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from floorwise.functions import aliased_columns, quoted
from floorwise.sinks.calc_store import CalcStore
from floorwise.sinks.editions import FINISHED_MARKER
from floorwise.sinks.folder import Folder
from floorwise.splits import read_with_small_splits

# A file's path, size and modification time. A rewritten file is treated as unindexed.
FileSignature = tuple[str, int, int]

SIGNATURE_COLUMNS = {
    "file": "_metadata.file_path",
    "bytes": "_metadata.file_size",
    "changed": "unix_millis(_metadata.file_modification_time)",
}
INDEX_PART_SCHEMA = "file string, bytes bigint, changed bigint, calc_id string"


@dataclass(frozen=True)
class FileIndex:
    """An index, stored in `folder`, of the calculations in each file of the read-only `table`."""

    table: CalcStore
    folder: Folder

    @cached_property
    def stamps(self) -> dict[str, FileSignature]:
        """The signature of each of the table's input files, keyed by URI."""
        files = sorted(map(unquote, self.table.read().inputFiles()))
        signatures_by_path = {
            sig[0]: sig for sig in map(_get_file_signature, self.table.folder.listing())
        }
        return {file: signatures_by_path[_path(file)] for file in files}

    def files_of(self, calcs: DataFrame) -> list[str]:
        """Return the table's files, excluding those indexed as containing none of the `calcs`.

        Collects at most one row per file to the driver, which must list every file anyway.
        """
        index = self.folder.spark.read.schema(INDEX_PART_SCHEMA).parquet(
            *self._updated_parts()
        )
        unmatched_files = (
            index.join(
                calcs.selectExpr("calc_id", "true AS is_chosen"), "calc_id", "left"
            )
            .groupBy(*SIGNATURE_COLUMNS)
            .agg(*aliased_columns(chosen="count(is_chosen)"))
            .where("chosen = 0")
            .collect()
        )
        pruned = {
            _get_file_signature((unquote(row.file), row.bytes, row.changed))
            for row in unmatched_files
        }
        return [file for file, sig in self.stamps.items() if sig not in pruned]

    def read(self, files: list[str]) -> DataFrame:
        """Read the given files of the table, including any partition columns."""
        if not files:
            return self.table.read([])
        escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files)

        def read_files(spark: SparkSession) -> DataFrame:
            reader = spark.read.schema(self.table.schema).option(
                "basePath", self.table.folder.path
            )
            return reader.parquet(*escaped_paths).select(
                *map(quoted, self.table.schema.names)
            )

        return read_with_small_splits(self.folder.spark, read_files)

    def _updated_parts(self) -> list[str]:
        """Index any new files and return the paths of the parts that cover the current files.

        A part's commit marker is written last, so reports can run concurrently or be interrupted.
        """
        parts, unindexed = [], set(self.stamps.values())
        for part in (self.folder / name for name in sorted(self.folder.names())):
            if (part / FINISHED_MARKER).exists():
                indexed = set(map(tuple, json.loads(part.read_text(FINISHED_MARKER))))
                if not unindexed.isdisjoint(indexed):
                    parts.append(part)
                    unindexed -= indexed
        if unindexed:
            part = self.folder.unused()
            rows = self.read(
                [file for file, sig in self.stamps.items() if sig in unindexed]
            )
            rows.select(
                *aliased_columns(**SIGNATURE_COLUMNS), "calc_id"
            ).distinct().write.parquet((part / "calcs").path)
            part.write_text(FINISHED_MARKER, json.dumps(sorted(unindexed)))
            parts.append(part)
        return [(part / "calcs").path for part in parts]


def _get_file_signature(file: tuple[str, int, int]) -> FileSignature:
    uri, size, modified_at = file
    return _path(uri), size, modified_at


def _path(uri: str) -> str:
    """Strip a URI's scheme and host, which Spark and the file system format differently."""
    return re.sub(r"^[\w+.-]+:(//[^/]*)?", "", uri)
