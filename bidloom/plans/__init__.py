"""Named queries over a directory of input tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that write data also take
`output`, which defaults to a new directory under `spark.checkpoint.dir`. Each module has a matching
`*_sql` module with equivalent DuckDB queries, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bidloom.plans import (
    advice,
    bidding,
    changes,
    classes,
    exports,
    imports,
    keywords,
    learning,
    performance,
    quality,
    state,
    streams,
    uploads,
)

MODULES = (
    imports,
    exports,
    advice,
    state,
    classes,
    quality,
    changes,
    performance,
    keywords,
    bidding,
    uploads,
    streams,
    learning,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
