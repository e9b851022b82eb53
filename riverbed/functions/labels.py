"""Label-set predicates for property-graph nodes.

A node's labels are a set: order and repeats in the stored list carry no meaning,
so every job normalises them with :func:`label_set` and tests membership with
``array_contains`` which stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_set(labels: Column | str = "labels") -> Column:
    """Distinct labels sorted ascending by code point; an empty list stays empty."""
    c = F.col(labels) if isinstance(labels, str) else labels
    return F.sort_array(F.array_distinct(c))


def has_label(label: str, labels: Column | str = "labels") -> Column:
    c = F.col(labels) if isinstance(labels, str) else labels
    return F.array_contains(c, F.lit(label))


def has_labels(all_of: Iterable[str] = (), none_of: Iterable[str] = (),
               labels: Column | str = "labels") -> Column:
    """True when the node carries every label of ``all_of`` and none of ``none_of``."""
    cond = F.lit(True)
    for label in all_of:
        cond = cond & has_label(label, labels)
    for label in none_of:
        cond = cond & ~has_label(label, labels)
    return cond


def has_any_label(options: Iterable[str], labels: Column | str = "labels") -> Column:
    c = F.col(labels) if isinstance(labels, str) else labels
    return F.arrays_overlap(c, F.array(*[F.lit(x) for x in options]))
