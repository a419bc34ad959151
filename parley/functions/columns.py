"""Scalar column helpers: dates, flags, null spellings, paths and hashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` string as a date; null when empty, malformed or not a real day."""
    return F.try_to_date(_col(c), DAY_FORMAT)


def crawl_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` as a zone-less timestamp, null when unparsable.

    The parts are assembled with ``try_make_timestamp_ntz`` so the value is the
    exact wall-clock time whatever the session time zone is.
    """
    c = _col(c)
    pattern = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(\.\d{1,6})?)$"
    ok = c.rlike(pattern)

    def part(i: int) -> Column:
        return F.regexp_extract(c, pattern, i)

    return F.when(ok, F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(16,6)")))


def flag(c: Column | str, true_values: Iterable[str] = ("True",),
         false_values: Iterable[str] = ("False",), ignore_case: bool = False) -> Column:
    """A stringified flag as a boolean; any other spelling, ``'None'`` included, is null."""
    c = _col(c)
    if ignore_case:
        c = F.lower(c)
        true_values = [v.lower() for v in true_values]
        false_values = [v.lower() for v in false_values]
    return (F.when(c.isin(list(true_values)), F.lit(True))
            .when(c.isin(list(false_values)), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def none_to_null(c: Column | str) -> Column:
    """Turns the client's ``'None'`` spelling of a missing value into a real null."""
    c = _col(c)
    return F.when(c == F.lit("None"), F.lit(None).cast("string")).otherwise(c)


def dialog_slug(c: Column | str) -> Column:
    """Archive folder name of a chat title: space, ``/`` and ``|`` become ``_``; ``:`` is removed."""
    return F.translate(_col(c), " /|:", "___")


def file_name_of(path: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def sender_id(user: Column | str = "user") -> Column:
    """``user.id``; null when the whole sender record is null."""
    return _col(user).getField("id")


def hash_fraction(text: Column | str, seed: str) -> Column:
    """First 8 hex digits of ``md5(seed || ':' || text)`` read as unsigned and divided by 2^32.

    A deterministic, partition-independent number in [0, 1) per text, used to
    split data so that every copy of a text lands on the same side.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(text)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
