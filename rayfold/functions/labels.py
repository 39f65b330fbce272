"""Expressions over the label columns of a manifest."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, when

from rayfold.schema import FINDINGS


def pack_labels(element_type: str = "float") -> Column:
    """Pack the label columns into an array in `FINDINGS` order, preserving nulls."""
    return expr(f"CAST(array({', '.join(FINDINGS)}) AS array<{element_type}>)")


def pack_hard_labels() -> Column:
    """Pack the label columns into an array, replacing values other than 0 and 1 with null so test metrics skip them."""
    return expr(
        f"array({', '.join(f'IF({name} IN (0, 1), {name}, NULL)' for name in FINDINGS)})"
    )


def label_kind(label: Column) -> Column:
    """Classify a raw label as `positive`, `negative`, `uncertain`, `blank` or `invalid`."""
    return (
        when(label.isNull(), "blank")
        .when(label == 1, "positive")
        .when(label == 0, "negative")
        .when(label == -1, "uncertain")
        .otherwise("invalid")
    )


def finding_names() -> Column:
    """Return an array of all finding names, in order."""
    return expr(f"array({', '.join(map(repr, FINDINGS))})")


def finding_name(finding_no: Column | str = "finding_no") -> Column:
    """Map an index in a label or score vector to its finding name, aliased as `finding`."""
    return get(finding_names(), finding_no).alias("finding")
