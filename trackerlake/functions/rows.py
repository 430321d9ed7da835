"""Expressions that generate rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(column_names: Sequence[str], *rows: Sequence) -> Column:
    """Explode each input row into the given ``rows``, whose values are columns or literals."""
    structs = (
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(column_names, row, strict=True)
            )
        )
        for row in rows
    )
    return F.inline(F.array(*structs))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it once per row.

    Catalyst inlines a plain projection into every downstream filter, which would reparse the same
    JSON for each predicate. A generator acts as an optimization barrier.
    """
    return F.explode(F.array(value))
