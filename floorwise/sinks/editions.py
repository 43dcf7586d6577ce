"""Versioned output folders with atomic publishing.

Each run writes to a new `edition-NNNNNN` folder and commits it by writing a marker file last.
Readers use the latest committed edition, so a rerun replaces earlier output atomically and an
interrupted run leaves the previous output current. Nothing is overwritten or deleted. Concurrent
writers to the same folder are not supported.
"""

import json
import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from floorwise.errors import NoPublishedOutputError
from floorwise.session import new_scratch_folder
from floorwise.sinks.folder import Folder

log = logging.getLogger(__name__)

EDITION_NAME_PATTERN = re.compile(r"edition-([0-9]{6,})")
FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Edition:
    """One version of the output, with the run's metadata in `notes`."""

    number: int
    folder: Folder
    notes: dict[str, Any]


class Editions:
    """Manages the editions in one output folder."""

    def __init__(self, root: Folder):
        self._root = root
        matches = (EDITION_NAME_PATTERN.fullmatch(name) for name in root.names())
        self._highest_seen = max(
            (int(match[1]) for match in matches if match), default=0
        )

    def folder_of(self, number: int) -> Folder:
        return self._root / f"edition-{number:06d}"

    def current(self) -> Edition | None:
        """Return the latest committed edition, or None if there is none."""
        for number in range(self._highest(), 0, -1):
            folder = self.folder_of(number)
            if (folder / FINISHED_MARKER).exists():
                return Edition(
                    number, folder, json.loads(folder.read_text(FINISHED_MARKER))
                )
        return None

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Edition]:
        """Yield a new edition to write to, and commit it if the block exits without an error."""
        number = self._highest() + 1
        edition = Edition(number, self.folder_of(number), notes)
        edition.folder.create()
        yield edition
        edition.folder.write_text(
            FINISHED_MARKER, json.dumps(edition.notes, ensure_ascii=False)
        )
        log.info("published %s", edition.folder.path)

    def _highest(self) -> int:
        """Return the highest number in use without re-listing a long-running monitor's folder."""
        while self.folder_of(self._highest_seen + 1).exists():
            self._highest_seen += 1
        return self._highest_seen


def current_output(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed edition in a job's output `folder`."""
    edition = Editions(Folder(spark, folder)).current()
    if edition is None:
        raise NoPublishedOutputError(f"there is no finished output in {folder}")
    return edition.folder.path


def open_output_editions(
    spark: SparkSession, folder: str | None, purpose: str
) -> Editions:
    """Open the edition store in `folder`, or in a new scratch folder if none is given."""
    return Editions(Folder(spark, folder or new_scratch_folder(spark, purpose)))
