"""Column expressions (Column -> Column), all built from JVM-side Spark functions.

These are the small, reusable pieces of the registry vocabulary: status
normalisation, primary labels of compound valuations, text flags and
observability tests.  None of them leaves whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three observability statuses, in score order.
ACCESS_STATUSES = ("OBSERVED", "PARTIAL", "MNAR")


def c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm_upper(col: str | Column) -> Column:
    """Trim and upper-case a code (statuses, carrier codes, stereotypes)."""
    return F.upper(F.trim(c(col)))


def collapse_spaces(col: str | Column) -> Column:
    """Trim and collapse inner white-space runs to one space; case kept."""
    return F.trim(F.regexp_replace(c(col), r"\s+", " "))


def primary_label(col: str | Column, default: str = "Unknown") -> Column:
    """Text before the first '/', trimmed, first letter upper and the rest lower.

    Null or empty gives ``default``.
    """
    head = F.trim(F.substring_index(c(col), "/", 1))
    cap = F.concat(F.upper(F.substring(head, 1, 1)), F.lower(F.substring(head, 2, 1 << 30)))
    return F.when(head.isNull() | (head == ""), F.lit(default)).otherwise(cap)


def primary_raw(col: str | Column) -> Column:
    """Text before the first '/', trimmed, case kept (null stays null)."""
    return F.trim(F.substring_index(c(col), "/", 1))


def is_valid_access(col: str | Column) -> Column:
    """Whether the status is one of the known ones; false for null."""
    return F.coalesce(c(col).isin(*ACCESS_STATUSES), F.lit(False))


def access_score(col: str | Column) -> Column:
    """OBSERVED 0, PARTIAL 1, MNAR 2, anything else 0."""
    return (F.when(c(col) == "PARTIAL", 1).when(c(col) == "MNAR", 2).otherwise(0)).cast("int")


def risk_score(col: str | Column) -> Column:
    """None 0, Miscoordination 1, Conflict 2, Collusion 3, anything else 0."""
    return (
        F.when(c(col) == "Miscoordination", 1).when(c(col) == "Conflict", 2).when(c(col) == "Collusion", 3).otherwise(0)
    ).cast("int")


def binary_target(col: str | Column) -> Column:
    """1 when not fully observed (MNAR or PARTIAL), else 0."""
    return F.when(c(col).isin("MNAR", "PARTIAL"), 1).otherwise(0).cast("int")


def three_class_target(col: str | Column) -> Column:
    return (F.when(c(col) == "PARTIAL", 1).when(c(col) == "MNAR", 2).otherwise(0)).cast("int")


def first_match(col: str | Column, labels: Sequence[str], default: str = "Unknown") -> Column:
    """First label (in the given priority order) that the text contains, case-sensitive."""
    out = F.lit(default)
    for lab in reversed(list(labels)):
        out = F.when(c(col).contains(lab), F.lit(lab)).otherwise(out)
    return F.when(c(col).isNull(), F.lit(default)).otherwise(out)


def flag_prefix(col: str | Column, sep: str = " — ") -> Column:
    """Text before the first separator (whole text if absent), trimmed."""
    return F.trim(F.substring_index(c(col), sep, 1))


def is_observable(col: str | Column, missing_markers: Sequence[str] = ("Not available", "N/A")) -> Column:
    """Not null and containing none of the missing markers (case-sensitive)."""
    cond = c(col).isNotNull()
    for m in missing_markers:
        cond = cond & ~F.coalesce(c(col).contains(m), F.lit(False))
    return cond


def observable_text(col: str | Column, max_len: int = 80) -> Column:
    return F.when(is_observable(col), F.substring(c(col), 1, max_len))


def pct(num: Column, den: Column, scale: int = 1) -> Column:
    """100*num/den rounded half-even; null when den is 0."""
    return F.bround(F.when(den != 0, 100.0 * num / den), scale)


def strength_band(v: Column) -> Column:
    return (
        F.when(v > 0.3, "strong").when(v > 0.2, "moderate-strong").when(v > 0.1, "moderate").otherwise("weak")
    )


def item_key(actor_type: str | Column, val: str | Column, access: str | Column) -> Column:
    """Composite item: actor type with spaces as '_', then '__', valuation, '__', access."""
    return F.concat_ws("__", F.translate(c(actor_type), " ", "_"), c(val), c(access))


def sorted_join(values: Column, sep: str) -> Column:
    """Join a collected set sorted ascending by code point."""
    return F.concat_ws(sep, F.array_sort(values))
