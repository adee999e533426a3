"""Expressions over segments.

A segment specifies values for some attributes and uses `ANY` for those that it rolls up. Its
priority is a bitmask of the specified attributes, with the first attribute as the highest bit.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.rules import ATTRIBUTES

ANY = ""


def attribute_bit_weights(attributes: Sequence[str] = ATTRIBUTES) -> dict[str, int]:
    """Map each attribute to its bit weight, e.g. 4, 2 and 1 for three attributes."""
    return {
        name: 1 << (len(attributes) - 1 - index)
        for index, name in enumerate(attributes)
    }


def labels(attributes: Sequence[str] = ATTRIBUTES) -> list[Column]:
    """Cast the attributes to strings, replacing null with `ANY`."""
    return [
        F.coalesce(F.col(name).cast("string"), F.lit(ANY)).alias(name)
        for name in attributes
    ]


def priority(attributes: Sequence[str] = ATTRIBUTES) -> Column:
    """Sum the bit weights of the attributes that a segment specifies."""
    weights = [
        (F.col(name) != ANY).cast("int") * bit
        for name, bit in attribute_bit_weights(attributes).items()
    ]
    return reduce(add, weights)


def specificity(segment_priority: Column | str = "priority") -> Column:
    """Count the attributes that a segment specifies."""
    return F.bit_count(segment_priority)


def fallback_order(attributes: Sequence[str] = ATTRIBUTES) -> list[int]:
    """Return all priorities, best match first: by specificity, then by attribute weight."""
    masks = range(1 << len(attributes))
    return sorted(masks, key=lambda mask: (mask.bit_count(), mask), reverse=True)


def fallback_level(
    segment_priority: Column, attributes: Sequence[str] = ATTRIBUTES
) -> Column:
    """Return a segment's 1-based position in the fallback order."""
    return F.array_position(F.lit(fallback_order(attributes)), segment_priority).cast(
        "int"
    )
