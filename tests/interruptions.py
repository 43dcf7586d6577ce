"""Fault injection for interrupting a job just before it commits its output."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from floorwise.sinks.folder import Folder


@contextmanager
def stopped_before_finishing(output: str = "") -> Iterator[None]:
    """Fail the job between writing a folder whose path contains `output` and marking it complete."""
    original_write_text = Folder.write_text

    def failing_write_text(folder: Folder, name: str, text: str) -> None:
        if output in folder.path:
            raise InterruptedError("stopped by the test")
        original_write_text(folder, name, text)

    with (
        patch.object(Folder, "write_text", failing_write_text),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
