"""Finish (foiling) codes: preference rank and the labels the price service uses."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Preference order of finishes when choosing which printing to price (lower is better);
# any other code, or none, ranks after them.
FINISH_RANK = {"S": 0, "R": 1, "C": 2, "G": 3}
OTHER_FINISH_RANK = 4

# Finish code to the price service's printing label. Finish G has no label.
FINISH_LABELS = {"S": "Normal", "R": "Rainbow Foil", "C": "Cold Foil"}


def finish_rank(c: Column, ranks: dict[str, int] = FINISH_RANK) -> Column:
    expr = None
    for code, rank in ranks.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(code), F.lit(rank))
    return expr.otherwise(F.lit(OTHER_FINISH_RANK)).cast("int")


def _lookup(c: Column, mapping: dict[str, str]) -> Column:
    literal_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.when(c.isNotNull(), F.try_element_at(literal_map, c))


def finish_label(c: Column, labels: dict[str, str] = FINISH_LABELS) -> Column:
    """Printing label of a finish code; NULL for codes without a label (including G)."""
    return _lookup(c, labels)


def label_finish(c: Column, labels: dict[str, str] = FINISH_LABELS) -> Column:
    """Finish code of an exact, case-sensitive printing label; NULL otherwise."""
    return _lookup(c, {v: k for k, v in labels.items()})
