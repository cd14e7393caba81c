"""File layouts and schemas for the two vendor feeds, their stored tables and the delivery."""

from __future__ import annotations

from dataclasses import dataclass

FILE_NAME_COLUMN = "inv_source_file_nm"
FILE_PATH_COLUMN = "inv_source_file_path_txt"
SECURITY_DAY_KEYS = ("pricing_dt", "cusip_id")
HOLDING_DAY_KEYS = ("pricing_dt", "portfolio_id", "cusip_id")


@dataclass(frozen=True)
class Field:
    """A vendor file column: its source header, and its name and SQL type in the stored table."""

    heading: str
    name: str
    type: str
    required: bool = False

    @property
    def is_numeric(self) -> bool:
        return self.type in ("double", "bigint")


@dataclass(frozen=True)
class Feed:
    """Configuration for identifying, parsing and storing one vendor's files.

    ``path_word`` identifies the vendor's file paths, and ``groups_digits`` allows commas as thousands separators.
    ``stored_order`` lists the feed-specific columns, which are stored between the key and lineage columns.
    """

    name: str
    table: str
    path_word: str
    source_code: str
    banner_lines: int
    groups_digits: bool
    fields: tuple[Field, ...]
    stored_order: tuple[str, ...]

    @property
    def headings(self) -> list[str]:
        return [field.heading for field in self.fields]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_columns(self) -> list[str]:
        return [
            "inv_source_cd",
            FILE_NAME_COLUMN,
            *SECURITY_DAY_KEYS,
            *self.stored_order,
            FILE_PATH_COLUMN,
            "load_ts",
        ]

    @property
    def stored_schema(self) -> str:
        types = {"pricing_dt": "date", "load_ts": "timestamp_ntz"} | {
            f.name: f.type for f in self.fields
        }
        return ", ".join(
            f"{name} {types.get(name, 'string')}" for name in self.stored_columns
        )


# The columns of a bond analytics file, in file order.
_BOND_FIELDS = (
    Field("CUSIP9", "cusip_id", "string"),
    Field("Eff Dur", "effective_duration", "double"),
    Field("Conv", "convexity", "double"),
    Field("OAS", "oas_bps", "bigint"),
    Field("Spread Dur", "spread_duration", "double"),
    Field("Coupon", "coupon_pct", "double"),
    Field("Accrual", "accrual_amt", "string"),
    Field("Par Value", "par_value", "bigint", required=True),
    Field("1M KRD", "krd_01m", "double"),
    Field("3M KRD", "krd_03m", "double"),
    Field("6M KRD", "krd_06m", "double"),
    Field("1Y KRD", "krd_01y", "double"),
    Field("2Y KRD", "krd_02y", "double"),
    Field("3Y KRD", "krd_03y", "double"),
    Field("4Y KRD", "krd_04y", "double"),
    Field("5Y KRD", "krd_05y", "double"),
    Field("6Y KRD", "krd_06y", "double"),
    Field("7Y KRD", "krd_07y", "double"),
    Field("8Y KRD", "krd_08y", "double"),
    Field("9Y KRD", "krd_09y", "double"),
    Field("10Y KRD", "krd_10y", "double"),
    Field("15Y KRD", "krd_15y", "double"),
    Field("20Y KRD", "krd_20y", "double"),
    Field("25Y KRD", "krd_25y", "double"),
    Field("30Y KRD", "krd_30y", "double"),
    Field("50Y KRD", "krd_50y", "double"),
)

# The columns of a price file, in file order.
_PRICE_FIELDS = (
    Field("portfolio_id", "portfolio_id", "string", required=True),
    Field("portfolio_desc", "portfolio_desc", "string", required=True),
    Field("pricing_dt", "pricing_dt", "date"),
    Field("cusip_id", "cusip_id", "string", required=True),
    Field("security_nm", "security_nm", "string", required=True),
    Field("security_typ", "security_typ", "string", required=True),
    Field("holdings_qty", "holdings_qty", "double"),
    Field("price_close_amt", "price_close_amt", "double"),
    Field("currency_typ", "currency_typ", "string", required=True),
)

# All bond analytics columns, and the subset of key rate durations at 18 points on the yield curve.
ANALYTICS = tuple(field.name for field in _BOND_FIELDS[1:])
KEY_RATES = tuple(name for name in ANALYTICS if name.startswith("krd_"))

BOND = Feed(
    name="bond",
    table="bond_analytics",
    path_word="bondedge",
    source_code="BDE",
    banner_lines=7,
    groups_digits=True,
    fields=_BOND_FIELDS,
    stored_order=ANALYTICS,
)
PRICE = Feed(
    name="price",
    table="security_prices",
    path_word="bloomberg",
    source_code="BBG",
    banner_lines=0,
    groups_digits=False,
    fields=_PRICE_FIELDS,
    stored_order=(
        "security_nm",
        "security_typ",
        "holdings_qty",
        "price_close_amt",
        "currency_typ",
        "portfolio_id",
        "portfolio_desc",
    ),
)
FEEDS = (BOND, PRICE)

DELIVERY_COLUMNS = ("pricing_date", "cusip9", "prices", *ANALYTICS)

# Lineage columns of the delivery base, which are never exported.
INTERNAL_COLUMNS = (
    "bondedge_source_file_nm",
    "bloomberg_source_file_nm",
    "bondedge_source_file_path_txt",
    "bloomberg_source_file_path_txt",
    "trading_day_num",
)

# Maps column names to the headers that the recipient expects.
DELIVERY_HEADINGS = {
    "pricing_date": "Pricing Date",
    "cusip9": "CUSIP9",
    "prices": "Prices",
}
DELIVERY_FILE_SCHEMA = (
    "`Pricing Date` string, CUSIP9 string, Prices decimal(15,8), "
    + ", ".join(f"{field.name} {field.type}" for field in _BOND_FIELDS[1:])
)
