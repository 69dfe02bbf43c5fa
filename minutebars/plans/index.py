"""Registry for looking up reports by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from minutebars.plans import (
    comovement,
    daily,
    exports,
    gains,
    intraday,
    jobs,
    liquidity,
    loading,
    models,
    profiling,
    quality,
    ranges,
    streams,
    trades,
)

_MODULES = (
    loading,
    profiling,
    quality,
    ranges,
    gains,
    intraday,
    daily,
    liquidity,
    comovement,
    trades,
    models,
    exports,
    jobs,
    streams,
)


class Report(NamedTuple):
    """A report's function, one-line description and optional SQL specification."""

    run: Callable[..., DataFrame]
    purpose: str
    sql: str | None

    @property
    def writes_files(self) -> bool:
        """Whether the report accepts an ``output_dir`` for persistent output files."""
        return "output_dir" in inspect.signature(self.run).parameters


def all_reports() -> dict[str, Report]:
    """Return all reports, keyed by function name."""
    return {
        name: Report(member, member.__doc__, vars(module).get(f"{name.upper()}_SQL"))
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
