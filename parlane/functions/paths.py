"""Column expressions that extract metadata from landing file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parlane.functions.dates import COMPACT_DATE_FORMAT, parse_date
from parlane.layouts import BOND, PRICE

MANUAL_PATH_KEYWORD = "manual"
MANUAL_SUFFIX = "-X"


def file_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def detect_vendor(path: Column) -> Column:
    """Return the feed whose vendor keyword appears in the path. The bond feed takes precedence if both match."""
    return F.when(path.contains(BOND.path_word), BOND.name).when(
        path.contains(PRICE.path_word), PRICE.name
    )


def detect_feed(path: Column) -> Column:
    """Return a landing file's feed, or null. The extension can appear anywhere, so ``x.csv.bak`` matches."""
    return F.when(path.contains(".csv") | path.contains(".txt"), detect_vendor(path))


def extract_file_date(feed: Column, name: Column) -> Column:
    """The date in a name like ``DailyFSAttr20240111_B1.csv`` (bond) or ``holdings.240110.1.txt`` (price)."""
    bond_digits = F.regexp_extract(name, r"\A[^r.]*r([0-9]{8})", 1)
    price_digits = F.try_element_at(
        F.split(F.replace(name, F.lit(".txt")), r"\."), F.lit(-2)
    )
    digits = F.when(feed == BOND.name, bond_digits).when(
        feed == PRICE.name, F.concat(F.lit("20"), price_digits)
    )
    return parse_date(digits, COMPACT_DATE_FORMAT)


def source_code(feed: Column, path: Column) -> Column:
    """Return the feed's source code, appending ``MANUAL_SUFFIX`` for manually uploaded files."""
    code = F.when(feed == BOND.name, BOND.source_code).when(
        feed == PRICE.name, PRICE.source_code
    )
    return F.concat(
        code, F.when(path.contains(MANUAL_PATH_KEYWORD), MANUAL_SUFFIX).otherwise("")
    )


def is_manual(code: Column) -> Column:
    """Check whether a source code indicates a manual load."""
    return code.endswith(MANUAL_SUFFIX)
