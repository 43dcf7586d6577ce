"""A file-based cache of small results, so that later reports can skip recomputing them."""

import hashlib
import json
from collections.abc import Callable
from typing import Any

from floorwise.sinks.editions import FINISHED_MARKER
from floorwise.sinks.folder import Folder

# Part of every cache key; increment it to invalidate entries written by earlier code.
CACHE_FORMAT_VERSION = 1


def get_or_compute(
    cache_dir: Folder, key: Any, compute: Callable[[Folder], Any]
) -> Any:
    """Return the JSON value cached under `key`, which must include all of the value's inputs.

    On a cache miss, `compute` is called with a new folder for any associated tables. Each attempt
    has its own folder and commits it last, so reports can run concurrently or be interrupted.
    """
    entry = cache_dir / json_digest([CACHE_FORMAT_VERSION, key])
    for attempt in sorted(entry.names()):
        if (entry / attempt / FINISHED_MARKER).exists():
            return json.loads((entry / attempt).read_text(FINISHED_MARKER))
    attempt = entry.unused()
    serialized = json.dumps(compute(attempt), ensure_ascii=False)
    attempt.write_text(FINISHED_MARKER, serialized)
    return json.loads(serialized)


def json_digest(value: Any) -> str:
    """Return a truncated SHA-256 hex digest of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:32]
