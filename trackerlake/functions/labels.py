"""Issue label expressions. Matching is by case-sensitive substring: ``bug`` matches ``debug`` but not ``Bug``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that identify bug and feature labels.
BUG = "bug"
FEATURE = "feature"


def filter_labels_containing(labels: Column | str, keyword: str) -> Column:
    """Return the labels that contain ``keyword``."""
    return F.filter(labels, lambda label: label.contains(keyword))


def has_label_like(labels: Column | str, keyword: str) -> Column:
    """Return whether any label contains ``keyword``."""
    return F.exists(labels, lambda label: label.contains(keyword))


def label_set(labels: Column | str) -> Column:
    """Deduplicate and sort labels so that the arrays can be compared as sets."""
    return F.sort_array(F.array_distinct(labels))
