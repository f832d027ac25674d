"""App version texts such as `3.12.0`, `3.9.0-beta.1` and `nightly`."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_RELEASE = r"^\d+\.\d+\.\d+"
_RELEASE_TYPE = "array<decimal(38, 0)>"


def parse_release(version: Column) -> Column:
    """Parse the major.minor.patch prefix into an array that compares numerically, or null."""
    components = F.split(F.regexp_extract(version, _RELEASE, 0), r"\.")
    return F.when(version.rlike(_RELEASE), components.try_cast(_RELEASE_TYPE))


def is_plain_release_below(version: Column, upper_bound: Sequence[int]) -> Column:
    """Return whether `version` is an unsuffixed release older than `upper_bound`; never null."""
    is_older = parse_release(version) < F.lit(list(upper_bound)).cast(_RELEASE_TYPE)
    return F.coalesce(version.rlike(_RELEASE + r"\z") & is_older, F.lit(False))


def version_parts(version: Column) -> Column:
    """Split `version` on dots if it starts with two numeric parts; otherwise return null."""
    return F.when(version.rlike(r"^\d*\.\d*\."), F.split(version, r"\."))
