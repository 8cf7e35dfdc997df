"""Casts from JSON text to typed columns, and the star schema's key rules.

Strict casts fail the query on a non-NULL value they cannot convert, so a gold
table is never built from half-parsed data. They are written with
``try_cast`` plus ``raise_error`` so that they behave the same whether or not
the session runs in ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted spellings of booleans (compared case-insensitively, after trimming).
TRUE_WORDS = ["true", "t", "yes", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "off", "0"]

# A timestamp must at least start with a calendar date; Spark alone would also
# accept a bare year such as "2024".
_DATE_PREFIX = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Spark reads "12d" and "12f" as numbers, as in a program's source.
_TYPE_SUFFIX = r"[0-9.][dDfF]\s*$"


def _reason(text: Column, target: str, label: str) -> Column:
    return F.concat(F.lit(f"cannot cast {label} value '"), text, F.lit(f"' to {target}"))


# Column that says which value of a row was refused, where refusals are marked.
REFUSED = "refused_value"


@dataclass
class Refusals:
    """Values that strict casts refuse: one table (tenant, reason) per set of rows they are applied to, or a mark in those rows."""

    marked: bool = False
    reasons: list[Column] = field(default_factory=list)
    tables: list[DataFrame] = field(default_factory=list)


_refusals: ContextVar[Refusals | None] = ContextVar("refusals", default=None)


@contextmanager
def _refusing(how: Refusals | None) -> Iterator[Refusals | None]:
    token = _refusals.set(how)
    try:
        yield how
    finally:
        _refusals.reset(token)


def collecting_refusals() -> AbstractContextManager[Refusals]:
    """Strict casts made meanwhile give NULL instead of failing, and what they refuse is collected."""
    return _refusing(Refusals())


def marking_refusals() -> AbstractContextManager[Refusals]:
    """Strict casts made meanwhile give NULL instead of failing, and the rows they are applied to say why in ``REFUSED``."""
    return _refusing(Refusals(marked=True))


def failing_unless_collected() -> AbstractContextManager[Refusals | None]:
    """For casts that filter rows: a row that is left out can't carry a mark, so these fail where others mark."""
    found = _refusals.get()
    return _refusing(None if found is None or found.marked else found)


def applied_to(rows: DataFrame) -> DataFrame:
    """``rows``, as those which the strict casts made since the last call apply to: noted or marked if refusals are."""
    found = _refusals.get()
    if found is None or not found.reasons:
        return rows
    reasons, found.reasons = found.reasons, []
    if found.marked:
        # Unlike coalesce, least always evaluates every reason, so a parse is shared with the column that it fills.
        return rows.withColumn(REFUSED, F.least(*reasons) if len(reasons) > 1 else reasons[0])
    found.tables.append(rows.select("tenant", F.coalesce(*reasons).alias("reason")).where("reason is not null"))
    return rows


def try_double(text: Column) -> Column:
    """Number or numeric text to double; anything else gives NULL."""
    return F.when(~text.rlike(_TYPE_SUFFIX), text.try_cast("double"))


def try_int(text: Column) -> Column:
    """Through double, rounded half to even (0.5 -> 0, 2.5 -> 2, 2.7 -> 3)."""
    return F.rint(try_double(text)).try_cast("int")


def try_boolean(text: Column) -> Column:
    word = F.lower(F.trim(text))
    return (
        F.when(word.isin(TRUE_WORDS), F.lit(True))
        .when(word.isin(FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def try_timestamp(text: Column) -> Column:
    """ISO 8601 text to an instant; no offset means UTC (the session zone),
    a date alone means midnight. Malformed text gives NULL."""
    return F.when(
        text.rlike(_DATE_PREFIX), text.try_cast("timestamp")
    ).otherwise(F.lit(None).cast("timestamp"))


def _strict(text: Column, parsed: Column, target: str, label: str) -> Column:
    found = _refusals.get()
    if found is not None:
        found.reasons.append(F.when(text.isNotNull() & parsed.isNull(), _reason(text, target, label)))
        return parsed
    # The parse appears once: a NULL result from non-NULL text raises.
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(_reason(text, target, label))))


def to_double(text: Column, label: str = "field") -> Column:
    return _strict(text, try_double(text), "double", label)


def to_int(text: Column, label: str = "field") -> Column:
    return _strict(text, try_int(text), "int", label)


def to_boolean(text: Column, label: str = "field") -> Column:
    return _strict(text, try_boolean(text), "boolean", label)


def to_timestamp(text: Column, label: str = "field") -> Column:
    return _strict(text, try_timestamp(text), "timestamp", label)


TRY_CASTS = {
    "double": try_double,
    "int": try_int,
    "boolean": try_boolean,
    "timestamp": try_timestamp,
}

STRICT_CASTS = {
    "double": to_double,
    "int": to_int,
    "boolean": to_boolean,
    "timestamp": to_timestamp,
}


# The creation time kept in the envelope must begin with the date itself.
_DATE_START = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def lenient_timestamp(text: Column) -> Column:
    """Instant from text starting ``yyyy-MM-dd``; anything else gives NULL."""
    return F.when(text.rlike(_DATE_START), text.try_cast("timestamp")).otherwise(
        F.lit(None).cast("timestamp")
    )


def truncate(text: Column, length: int) -> Column:
    """First ``length`` characters (Unicode code points), like ``VARCHAR(n)``."""
    return F.substring(text, 1, length)


def key(value: Column, branch_nro: Column) -> Column:
    """Star-schema key ``<source id>-<branch number>``; NULL id gives NULL."""
    return F.concat(value, F.lit("-"), branch_nro.cast("string"))


def key_or_zero(value: Column, branch_nro: Column) -> Column:
    """Like :func:`key`, but a missing id becomes ``0`` (``0-<n>``)."""
    return key(F.coalesce(value, F.lit("0")), branch_nro)


def cursor_text(ts: Column) -> Column:
    """Instant as whole-second UTC text ``yyyy-MM-ddTHH:mm:ssZ``."""
    return F.date_format(F.date_trunc("second", ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")
