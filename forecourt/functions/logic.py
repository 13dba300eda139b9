"""Multi-column predicates and grouping labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, grouping_id, isnull, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def any_null(column_names: Iterable[str]) -> Column:
    """Return true if any of the named columns is null."""
    return any_of(isnull(name) for name in column_names)


def grain_label(labels: Mapping[int, str]) -> Column:
    """Map the grouping id of a cube or rollup row to its label in `labels`."""
    return coalesce(
        *(when(grouping_id() == level, label) for level, label in labels.items())
    )
