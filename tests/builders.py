"""Builders for small input rows and vendor files. All securities, portfolios and values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from parlane.layouts import BOND, KEY_RATES
from parlane.sources.tables import SCHEMAS

HOLIDAYS = (
    date(2023, 11, 23),
    date(2023, 11, 24),
    date(2023, 12, 25),
    date(2024, 1, 1),
    date(2024, 1, 15),
)
BOND_HEADER = ",".join(BOND.headings)
BOND_PATH = "in/bondedge/DailyFSAttr20240111_B1.csv"
PRICE_PATH = "in/bloomberg/holdings_B1.240110.1.txt"
NOON = datetime(2024, 1, 11, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns),
    )


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the given input table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), path)


def write_text(path: Path, content: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


def calendar_rows(
    start_date: date = date(2023, 11, 19), end_date: date = date(2024, 1, 21)
) -> list[dict]:
    rows = []
    for asset_class, holidays in (("fixed income", HOLIDAYS), ("equity", HOLIDAYS[:1])):
        trading_day_num = 100
        for offset in range((end_date - start_date).days + 1):
            day = start_date + timedelta(offset)
            day_type = (
                "weekend"
                if day.weekday() > 4
                else "holiday" if day in holidays else "trading"
            )
            trading_day_num += day_type == "trading"
            key = {"calendar_dt": day, "asset_class_desc": asset_class}
            rows.append(
                key | {"trading_day_num": trading_day_num, "trading_date_typ": day_type}
            )
    return rows


def bond(day: date, cusip: str | None, **changes) -> dict:
    file_name = f"DailyFSAttr{day:%Y%m%d}_H.csv"
    return {
        "inv_source_cd": "BDE",
        "inv_source_file_nm": file_name,
        "pricing_dt": day,
        "cusip_id": cusip,
        "effective_duration": 4.5,
        "convexity": 0.25,
        "oas_bps": 80,
        "spread_duration": 4.0,
        "coupon_pct": 5.0,
        "accrual_amt": "1,234.50",
        "par_value": 1000,
        **dict.fromkeys(KEY_RATES, 0.25),
        "inv_source_file_path_txt": f"in/bondedge/{file_name}",
        "load_ts": datetime.combine(day, time(20)),
    } | changes


def price(
    day: date | None, cusip: str, amount: float | None = 100.0, **changes
) -> dict:
    file_dt = day or NOON.date()
    file_name = f"holdings_H.{file_dt:%y%m%d}.1.txt"
    return {
        "inv_source_cd": "BBG",
        "inv_source_file_nm": file_name,
        "pricing_dt": day,
        "cusip_id": cusip,
        "security_nm": "ALPHA 5% 2030",
        "security_typ": "CORP",
        "holdings_qty": 1000.0,
        "price_close_amt": amount,
        "currency_typ": "USD",
        "portfolio_id": "P1",
        "portfolio_desc": "CORE",
        "inv_source_file_path_txt": f"in/bloomberg/{file_name}",
        "load_ts": datetime.combine(file_dt, time(18)),
    } | changes


def bond_line(cusip: str = "AAA111111", **cells: str) -> str:
    defaults = dict.fromkeys(BOND.field_names, "0.5") | {
        "cusip_id": cusip,
        "oas_bps": "12",
        "par_value": "1000",
    }
    return ",".join((defaults | cells).values())


def price_line(cusip: str = "AAA111111", **cells: str) -> str:
    defaults = {
        "portfolio_id": "p1",
        "portfolio_desc": "Core",
        "pricing_dt": "20240110",
        "cusip_id": cusip,
        "security_nm": "Alpha 4% 2030",
        "security_typ": "CORP",
        "holdings_qty": "1000",
        "price_close_amt": "99.5",
        "currency_typ": "USD",
    }
    return ",".join((defaults | cells).values())


def bond_text(
    lines: Sequence[str], banner_date: str = "01/10/2024", header: str = BOND_HEADER
) -> str:
    banner = [
        "Daily attributes",
        "Book, B1",
        f"Pricing Date, {banner_date},",
        "",
        "Currency, USD",
        "",
        ",,,",
    ]
    return "\n".join([*banner, header, *lines, "End of report,,,"]) + "\n"


def price_text(lines: Sequence[str]) -> str:
    return "\n".join(["header line", *lines, "END-OF-FILE"]) + "\n"


def drop(file_id: int, path: str, content: str, arrived_ts: datetime = NOON) -> dict:
    return {
        "file_id": file_id,
        "file_path": path,
        "arrived_ts": arrived_ts,
        "content": content,
    }


def notification_payload(
    path: str, size: object = 10, bucket: object = "example-bucket"
) -> str:
    record = {
        "s3": {
            "bucket": {"name": bucket},
            "object": {"key": quote_plus(path, safe="/"), "size": size},
        }
    }
    return json.dumps({"Records": [record]})


def notification(event_id: int, payload: str | None, event_ts: datetime = NOON) -> dict:
    return {"event_id": event_id, "event_ts": event_ts, "payload": payload}


def request(request_id: int, requested_ts: datetime, **payload: object) -> dict:
    return {
        "request_id": request_id,
        "requested_ts": requested_ts,
        "payload": json.dumps(payload, default=str),
    }
