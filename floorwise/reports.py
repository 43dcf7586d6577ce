"""Discover report functions by name."""

from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

# A report takes a session, a source and keyword options.
Report = Callable[..., DataFrame]


def discover_reports(*modules: ModuleType) -> dict[str, Report]:
    """Return the public functions defined in the given `queries` modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
