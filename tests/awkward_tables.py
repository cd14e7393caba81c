"""A small set of input tables with many edge cases.

All data is synthetic, and much of the text is deliberately malformed.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from parlane.layouts import ANALYTICS, BOND, KEY_RATES, PRICE
from tests import builders
from tests.builders import (
    BOND_HEADER,
    bond_line,
    bond_text,
    notification_payload,
    price_line,
    price_text,
)

CUSIPS = [
    "",
    "0012",
    "NA",
    'Q"1, x',
    " pad ",
    "É森1",
    *(f"ISSUE{n % 7}{n:03d}" for n in range(30)),
]
DAYS = [
    date(2023, 11, 10),
    *(date(2023, 11, day) for day in (21, 22, 23, 24, 25, 27, 29, 30)),
    *(date(2023, 12, day) for day in (1, 4, 22, 25, 28, 29)),
    *(date(2024, 1, day) for day in (1, 2, 3, 4, 9, 30)),
]
DAYS_WITH_BAD_PRICES = {date(2023, 11, 21), date(2024, 1, 4), *builders.HOLIDAYS}
DAYS_WITH_REPEATED_BONDS = {date(2023, 11, 27), date(2024, 1, 4)}

EDGE_CASE_DOUBLES = [None, nan, inf, -inf, 0.0, -0.0, -3.5]
EDGE_CASE_PRICES = [
    *EDGE_CASE_DOUBLES,
    1e7,
    9999999.5,
    4e-7,
    5e-7,
    99.12345678,
    99.123456495,
    -99.1234565,
    100.0,
    101.0,
]
EDGE_CASE_STORED_TEXT = [
    None,
    "",
    "NULL",
    "N/A",
    " 1,0 ",
    'say "5"',
    "a\\b\\",
    "\\N",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    '""',
]

VALID_NUMBERS = ["", " ", "N/A", "nan", '"NULL"', "-1.#IND"]
VALID_NUMBERS += ["-12.7", ".002", "5.", "+1.5E-4", " 7 ", '"8"', '" 9 "', "9e17"]
INVALID_NUMBERS = [
    "1.5d",
    "Infinity",
    "1e18",
    "0x1p3",
    "--1",
    "NA ",
    "\t1",
    "1 2",
    "１２",
    ".",
    '","',
    "1e",
    '"1,5"',
]
VALID_TEXT = ["x", " é ", '"a, b"', '"a ""b"""', 'a"b"', 'a""b', '""""']
VALID_TEXT += ["\tnull\xa0", "null ", "Null", "n/A", '" "', "a\rb"]
INVALID_TEXT = [
    "",
    "NA",
    '"None"',
    '""',
    '"open',
    'odd"',
    '"a" ',
    '"a"b"c"',
    "one,too many",
]
ROW_DATES = ["2024-01-10", "01/10/2024", ' "20240110"', "20240110 "]
ROW_DATES += ["2024-01-09", "1/10/2024", "20240230", "", "00000101"]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = Random(seed)
    files = _landing_files(rng)
    tables = {
        "landing_files": files,
        "arrival_events": _notices(rng, files),
        "headed_extracts": _extracts(rng),
        "bond_analytics": _bonds(rng),
        "security_prices": _prices(rng),
        "trading_calendar": builders.calendar_rows(),
        "market_closures": _closures(),
        "export_requests": _requests(),
    }
    for name, rows in tables.items():
        builders.write_rows(folder / f"{name}.parquet", name, rows)


def _random_load_timestamps(rng: Random, day: date) -> list[datetime]:
    times = [
        datetime.combine(day, time(18)) + timedelta(hours=hours)
        for hours in (0, 14, 60)
    ]
    return rng.choice(
        [[], times[:1], times[:1], times[:1], times[:1], times[:2], times[1:], times]
    )


def _bonds(rng: Random) -> list[dict]:
    double_columns = [
        name
        for name in ANALYTICS
        if name not in ("oas_bps", "accrual_amt", "par_value")
    ]
    rows = []
    for day in DAYS:
        for cusip in [None, None, *CUSIPS[:-2]] if day != date(2023, 12, 1) else []:
            for load_ts in _random_load_timestamps(rng, day):
                key_rates = {name: round(rng.random() / 2, 2) for name in KEY_RATES}
                row = builders.bond(day, cusip, load_ts=load_ts, **key_rates)
                row["oas_bps"] = rng.choices(
                    [0, 80 + rng.randrange(9), 140, 900, -(10**17)], [2, 40, 1, 1, 1]
                )[0]
                row["accrual_amt"] = rng.choice(EDGE_CASE_STORED_TEXT)
                row["coupon_pct"] = rng.choice([0.0, 2.5, 5.0, 5.0, -1.0])
                if rng.random() < 0.2:
                    row[rng.choice(double_columns)] = rng.choice(EDGE_CASE_DOUBLES)
                rows.append(row)
                if day in DAYS_WITH_REPEATED_BONDS and rng.random() < 0.2:
                    rows.append(
                        row
                        | rng.choice(
                            [
                                {},
                                {"par_value": 7, "inv_source_file_path_txt": "a/first"},
                            ]
                        )
                    )
    return rows


def _prices(rng: Random) -> list[dict]:
    rows = []
    for day in DAYS:
        for cusip in CUSIPS[:-4] + CUSIPS[-2:] if day != date(2023, 12, 4) else []:
            for load_ts in _random_load_timestamps(rng, day):
                base_price = rng.choice(
                    [100.0] * 6
                    + [round(rng.uniform(98, 102), 9)] * 5
                    + [120.0, -5.0, 0.01, 9e6]
                )
                for portfolio in rng.choices(
                    ["P1", "P2", "", "Pé"], k=rng.randint(1, 3)
                ):
                    is_edge_case = day in DAYS_WITH_BAD_PRICES and rng.random() < 0.4
                    row = builders.price(
                        day,
                        cusip,
                        rng.choice(EDGE_CASE_PRICES) if is_edge_case else base_price,
                        load_ts=load_ts,
                    )
                    row |= {
                        "portfolio_id": portfolio,
                        "security_typ": "AB"[len(cusip) % 2],
                    }
                    rows.append(row | _random_overrides(rng))
    return rows


def _random_overrides(rng: Random) -> dict:
    overrides = [
        {"holdings_qty": rng.choice(EDGE_CASE_DOUBLES)},
        {"holdings_qty": 1000.004},
        {"pricing_dt": None},
        {"currency_typ": rng.choice(["", "EUR"])},
        {"security_typ": ""},
        {
            "security_nm": rng.choice(
                ["", "2031", "X 2023", "X 12031", "ÉTÉ 9999", "X 2040\n"]
            )
        },
        {
            "inv_source_cd": "BBG-X",
            "inv_source_file_path_txt": "a/manual",
            "inv_source_file_nm": rng.choice("xy"),
        },
    ]
    return rng.choice(overrides) if rng.random() < 0.3 else {}


def _edge_case_line(
    rng: Random, feed_name: str, error_rate: float, **cells: str
) -> str:
    feed, build_line = (BOND, bond_line) if feed_name == "bond" else (PRICE, price_line)
    field = rng.choice(feed.fields[:9])
    valid, invalid = (
        (VALID_NUMBERS, INVALID_NUMBERS)
        if field.is_numeric
        else (VALID_TEXT, INVALID_TEXT)
    )
    choices = (
        ROW_DATES
        if field.type == "date"
        else invalid if rng.random() < error_rate else valid
    )
    line = build_line(
        rng.choice(CUSIPS[6:]).lower(), **cells | {field.name: rng.choice(choices)}
    )
    variants = [line, "", "  ", line.replace(",", ", "), line.rpartition(",")[0]]
    return rng.choices(variants, [20, 1, 1, 3, error_rate * 5])[0]


def _landing_files(rng: Random) -> list[dict]:
    headers = [
        *[BOND_HEADER] * 12,
        BOND_HEADER.replace(",", ", ").replace("OAS", '"OAS"'),
        BOND_HEADER.replace("Conv,OAS", "OAS,Conv"),
        BOND_HEADER.replace("Conv", "Conv "),
        BOND_HEADER.replace("Conv,", ""),
        f"{BOND_HEADER},OAS,NA,,",
        f'"{BOND_HEADER}',
        f"  \n{BOND_HEADER}",
    ]
    files = []
    for _ in range(140):
        folder = rng.choice(
            ["in", "in", "in/manual/desk é+1%", "in/Manual", "_in/../a:b//"]
        )
        feed, error_rate, book = (
            rng.choice(["bond", "price"]),
            rng.choice([0, 0, 0.3]),
            rng.randrange(22),
        )
        lines = [
            _edge_case_line(rng, feed, error_rate) for _ in range(rng.randrange(7))
        ]
        if feed == "bond":
            day = rng.choice(["20240111"] * 9 + ["20240230", "20250101", "2024011"])
            banner = rng.choice(
                ["01/10/2024"] * 9
                + ["01 /10/2024 ", "1/10/2024", "01/09/2024", '"01/10/2024"']
            )
            path, content = f"bondedge/DailyFSAttr{day}_{book}.csv", bond_text(
                lines, banner, rng.choice(headers)
            )
        else:
            day = rng.choice(["240110"] * 9 + ["240111", "24011"])
            path, content = f"bloomberg/holdings_{book}.{day}.1.txt", price_text(lines)
        content = rng.choice(
            [content] * 4
            + [content.replace("\n", "\r\n"), content[:-1], content + "\n"]
        )
        files.append((f"{folder}/{path}", content))

    names = ["bondedge/DailyFSAttr20240111.csv", "bondedge/x.r20240111.csv.bak"]
    names += ["bloomberg/240110.txt.1", "bloomberg/a.txt"]
    files += [
        (name, content)
        for name in names
        for content in ("", "\n", "\r\n\r\n", "a\nb\nc,01/10/2024", "\n" * 9)
    ]
    edge_case_paths = [
        "BONDEDGE/a.csv",
        "bloomberg/a.TXT",
        "bloomberg/bondedge.txt",
        "bondedge.csv/",
        "",
    ]
    files += [(path, "x\ny\n") for path in edge_case_paths]
    friday_lines = [price_line(cusip, pricing_dt="20240112") for cusip in CUSIPS[6:9]]
    holiday_lines = [price_line(CUSIPS[6], pricing_dt="20240115", price_close_amt="7")]
    files += [
        (
            "in/bondedge/DailyFSAttr20240109_H.csv",
            bond_text([bond_line(CUSIPS[6])], "01/08/2024"),
        ),
        (
            "in/bloomberg/holdings_H.240103.1.txt",
            price_text([price_line(CUSIPS[6], pricing_dt="20240103")]),
        ),
        (
            "in/bondedge/DailyFSAttr20240116.csv",
            bond_text([bond_line(cusip) for cusip in CUSIPS[6:9]], "01/12/2024"),
        ),
        ("in/bloomberg/h.240112.1.txt", price_text(friday_lines)),
        ("in/bloomberg/h.240115.1.txt", price_text(holiday_lines)),
    ]
    arrival_times = [
        datetime(2024, 1, 11, 10, 0, 0, 999_999),
        datetime(2024, 1, 11, 10, 0, 0, 1),
        datetime(2024, 3, 10, 7, 30),
        datetime(2024, 10, 6, 2, 30),
        datetime(2024, 10, 6, 6, 30),
        datetime(2024, 11, 3, 6, 30),
    ]
    ids = rng.sample(range(-50, 10_000), len(files))
    return [
        builders.drop(file_id, *file, rng.choice(arrival_times))
        for file_id, file in zip(ids, files, strict=True)
    ]


def _notices(rng: Random, files: list[dict]) -> list[dict]:
    valid = notification_payload("KEY")
    payloads = [
        notification_payload(file["file_path"]) for file in rng.choices(files, k=150)
    ]
    payloads += [
        notification_payload("no/such bondedge.csv", size)
        for size in (None, "12", 1.5, 12.0, True, -3, 2**70)
    ]
    payloads += [
        notification_payload("x", bucket=bucket) for bucket in ("", None, 7, ["b"])
    ]
    edge_case_keys = [
        "a%2",
        "a%zz",
        "a%+1",
        "%FF",
        "%C3",
        "%EF%BF%BD",
        "%252B",
        "é+%2b",
    ]
    payloads += [valid.replace("KEY", key) for key in edge_case_keys]
    payloads += [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"Records": []}',
        '{"Records": {"0": 1}}',
        f"[{valid}]",
        f" {valid}\n",
    ]
    payloads += [
        valid[:-1],
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid}]",
        valid.lower(),
        valid.replace('"', "'"),
    ]
    payloads += [valid.replace('"KEY"', "12"), valid.replace("[", "[null, ")]
    start = datetime(2024, 10, 6)
    rows = [
        builders.notification(i, payload, start + timedelta(minutes=i))
        for i, payload in enumerate(payloads)
    ]
    return rows + rng.choices(rows, k=40)


def _extracts(rng: Random) -> list[dict]:
    rows = []
    for extract_id in range(60):
        feed, error_rate = rng.choice([BOND, PRICE]), 0.3
        header = list(feed.headings)
        if rng.random() < 0.6:
            weights = [*[9] * len(header), 9, 1]
            header = rng.choices(
                [*header, "other", '"open'], weights, k=len(header) + rng.randint(-3, 2)
            )
        lines = [
            ",".join(header),
            *(
                _edge_case_line(rng, feed.name, error_rate)
                for _ in range(rng.randrange(8))
            ),
        ]
        folder = rng.choice(
            [feed.path_word, feed.path_word.upper(), "Bloomberg/BondEdge", "elsewhere"]
        )
        content = rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(
            ["", "\n", "\n\n"]
        )
        content = rng.choices([content, "", f"\n{content}"], [20, 1, 1])[0]
        rows.append(
            {"extract_id": extract_id, "file_path": f"{folder}/x", "content": content}
        )
    return rows


def _closures() -> list[dict]:
    days = [
        None,
        date(2024, 1, 3),
        date(2024, 1, 22),
        *[date(2024, 7, 4)] * 2,
        date(2024, 7, 6),
        date(2026, 1, 2),
    ]
    asset_classes = [None, "fixed income", "Equity", "unknown"]
    return [
        {"closure_dt": day, "asset_class_desc": asset_class}
        for day in days
        for asset_class in asset_classes
    ]


def _requests() -> list[dict]:
    late_ts = datetime(2024, 2, 1, 1, 2, 3, 400)
    requests = [
        (datetime.combine(day, time(hour)), {"current_date": day})
        for day in DAYS
        for hour in (7, 8)
    ]
    requests += [
        (datetime(2023, 12, 2), {"start_date": "2023-11-18", "end_date": "2023-12-05"}),
        (late_ts, {"current_date": "2023-11-25"}),
        (late_ts, {"current_date": "2023-11-25"}),
        (
            late_ts,
            {
                "current_date": "2024-1-3",
                "start_date": "2024-01-03",
                "end_date": "2024-01-03",
            },
        ),
        (late_ts, {"start_date": "2024-01-05", "end_date": "2024-01-01"}),
        (late_ts, {"start_date": "2024-01-05"}),
        *(
            (late_ts, {"current_date": value})
            for value in ("2024-02-30", " 2024-01-03", "2024-01-03\n", 20240103, None)
        ),
    ]
    rows = [
        builders.request(i, requested_ts, **payload)
        for i, (requested_ts, payload) in enumerate(requests)
    ]
    valid = '{"current_date": "2024-01-03"}'
    malformed = [None, valid[:-1], f"[{valid}]", valid + "}"]
    rows += [
        {"request_id": -i, "requested_ts": late_ts, "payload": text}
        for i, text in enumerate(malformed, 1)
    ]
    return rows + rows[:5]
