"""Tests for file validation, feed tables and ingest jobs, using synthetic valid and corrupted files."""

from __future__ import annotations

import os
import re
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parlane.jobs.combined import REJECTED_EXTRACTS, load_extracts
from parlane.jobs.ingest import (
    CHECK_RESULTS_TABLE,
    LONG_FILE_LINES,
    QUARANTINE_TABLE,
    compute_file_verdicts,
    ingest,
    ingest_folder,
    ingest_leniently,
    convert_selected_files,
)
from parlane.layouts import BOND, PRICE
from parlane.operators.feed_rows import cleaned_rows
from parlane.sinks.feed_table import FeedTable
from parlane.sinks.warehouse import Warehouse
from parlane.sources import folders
from tests.builders import (
    BOND_HEADER,
    BOND_PATH,
    NOON,
    PRICE_PATH,
    bond_line,
    bond_text,
    drop,
    create_df,
    price,
    price_line,
    price_text,
    write_text,
)
from tests.comparison import physical_plan

LATER = NOON + timedelta(microseconds=1)

FILE_VALIDATION_CASES = [
    (BOND_PATH, bond_text([bond_line()]), "accepted"),
    (BOND_PATH, bond_text(["short,1,2,3,4,5,6,5.5"]), "accepted"),
    (BOND_PATH, bond_text([bond_line()]) + "\n", "unreadable"),
    (BOND_PATH, bond_text([bond_line() + ","]), "unreadable"),
    (BOND_PATH, bond_text([bond_line('"open')]), "unreadable"),
    (BOND_PATH, bond_text([bond_line(oas_bps="wide")]), "unreadable"),
    (BOND_PATH, bond_text([bond_line(par_value="")], "01/09/2024"), "unreadable"),
    (BOND_PATH, "", "unreadable"),
    (BOND_PATH.replace("2024", "2030"), bond_text([bond_line()]), "no_expected_date"),
    (BOND_PATH, bond_text([], "01/11/2024"), "date_mismatch"),
    (BOND_PATH, bond_text([]), "empty"),
    (
        BOND_PATH,
        bond_text(["a,b"], header=BOND_HEADER.removeprefix("CUSIP9,")),
        "column_count",
    ),
    (BOND_PATH, bond_text(["a,b"], header=BOND_HEADER.lower()), "column_names"),
    (
        PRICE_PATH,
        price_text([price_line(price_close_amt="N/A"), price_line(pricing_dt="")]),
        "accepted",
    ),
    (PRICE_PATH, price_text([price_line(holdings_qty='"1,000"')]), "unreadable"),
    (PRICE_PATH, price_text(["  "]), "empty"),
    (PRICE_PATH, price_text([price_line(currency_typ="NA")]), "missing_text"),
    (PRICE_PATH, price_text([price_line()]) + "\n", "missing_text"),
    (
        PRICE_PATH,
        price_text([price_line(pricing_dt="20240109"), price_line()]),
        "date_mismatch",
    ),
]


def make_price_file(file_id, cusips, arrived_ts=NOON, path=PRICE_PATH):
    return drop(
        file_id, path, price_text([price_line(cusip) for cusip in cusips]), arrived_ts
    )


def load_prices(warehouse, *file_rows):
    ingest(
        create_df(warehouse.spark, "landing_files", file_rows), None, warehouse, [PRICE]
    )


def get_stored_cusips(warehouse):
    rows = warehouse.spark.sql(
        f"SELECT cusip_id FROM {warehouse.database}.security_prices"
    ).collect()
    return "".join(sorted(row.cusip_id for row in rows))


def test_file_verdict_reports_first_failed_check(spark, calendar):
    file_rows = [
        drop(file_id, path, content)
        for file_id, (path, content, _) in enumerate(FILE_VALIDATION_CASES)
    ]
    files = create_df(spark, "landing_files", file_rows)
    verdicts = sorted(
        compute_file_verdicts(files, calendar).select("file_id", "verdict").collect()
    )
    assert [row.verdict for row in verdicts] == [
        verdict for _, _, verdict in FILE_VALIDATION_CASES
    ]


def test_file_is_replaced_only_by_newer_accepted_file_with_same_name(warehouse):
    load_prices(
        warehouse,
        make_price_file(5, "AB"),
        make_price_file(1, "Z", path=PRICE_PATH.replace("B1", "B2")),
    )
    assert get_stored_cusips(warehouse) == "ABZ"
    load_prices(warehouse, make_price_file(4, "C"), make_price_file(9, "", LATER))
    assert get_stored_cusips(warehouse) == "ABZ"
    load_prices(warehouse, make_price_file(2, "DD", LATER, f"manual/{PRICE_PATH}"))
    assert get_stored_cusips(warehouse) == "DDZ"
    load_prices(warehouse, make_price_file(3, "E", LATER))
    assert get_stored_cusips(warehouse) == "EZ"
    with pytest.raises(ValueError, match="before them"):
        FeedTable(warehouse, PRICE).start_from(
            create_df(warehouse.spark, PRICE.table, [])
        )


def test_interrupted_merge_is_not_visible_and_can_be_retried(
    spark, warehouse, tmp_path
):
    source_metadata = {
        "inv_source_file_nm": Path(PRICE_PATH).name,
        "load_ts": datetime(2030, 1, 1),
    }
    history = [price(day, "H", **source_metadata) for day in (None, date(2024, 1, 2))]
    table = FeedTable(warehouse, PRICE)
    table.start_from(
        create_df(spark, PRICE.table, [*history, price(date(2024, 1, 2), "K")])
    )
    files = create_df(spark, "landing_files", [make_price_file(1, "AB")])
    candidates = compute_file_verdicts(files, None, [PRICE])

    with pytest.raises(Exception, match="executor lost"):
        failing_column = F.raise_error("executor lost").cast("string")
        table.store(
            candidates,
            lambda _: cleaned_rows(files, PRICE).withColumn("cusip_id", failing_column),
        )
    partial_load_path = tmp_path / "output/security_prices_rows/load_no=2"
    cleaned_rows(files, PRICE).limit(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(partial_load_path), mode="append", partitionBy="pricing_dt")
    FeedTable(warehouse, PRICE).publish()
    assert get_stored_cusips(warehouse) == "HHK"

    load_prices(warehouse, make_price_file(1, "AB"))
    assert get_stored_cusips(warehouse) == "ABK"
    reopened_warehouse = Warehouse(
        spark.newSession(), warehouse.files.folder, f"{warehouse.database}_again"
    )
    FeedTable(reopened_warehouse, PRICE).read()
    assert get_stored_cusips(reopened_warehouse) == "ABK"


def test_ingest_folder_reports_every_file_and_is_idempotent(
    warehouse, calendar, tmp_path
):
    manual_path = f"manual/desk é+1%41/{PRICE_PATH}"
    cases = {
        PRICE_PATH: (price_text([price_line("A")]), ("price", "replaced", None, 0)),
        manual_path: (
            price_text([price_line("é"), price_line("森")]),
            ("price", "stored", None, 2),
        ),
        f"year=2024/{BOND_PATH}": (
            bond_text([bond_line()]),
            ("bond", "stored", None, 1),
        ),
        "no bytes+é/bondedge.csv": ("", ("bond", "rejected", "unreadable", 0)),
        "bloomberg/h.240110.2.txt": (
            price_text(["p1"]),
            ("price", "rejected", "missing_text", 0),
        ),
        "custodian/cash.csv": ("x", (None, "ignored", None, 0)),
    }
    for second, (path, (content, _)) in enumerate(cases.items()):
        write_text(tmp_path / "landing" / path, content)
        os.utime(
            tmp_path / "landing" / path,
            (0, NOON.replace(second=second, tzinfo=UTC).timestamp()),
        )

    def ingest_and_verify():
        outcomes = ingest_folder(
            str(tmp_path / "landing"), calendar, warehouse
        ).collect()
        assert {row.file_path: row[2:] for row in outcomes} == {
            path: outcome for path, (_, outcome) in cases.items()
        }
        assert sorted(
            warehouse.table(QUARANTINE_TABLE).select("reason", "content").collect()
        ) == [
            ("missing_text", price_text(["p1"])),
            ("unreadable", ""),
        ]
        alerts = warehouse.table(CHECK_RESULTS_TABLE).collect()
        assert sorted(alert.severity for alert in alerts) == [
            "condition_error",
            "critical",
        ]
        assert all(alert.subject in alert.message for alert in alerts)
        return sorted((tmp_path / "output").glob("*_rows/**/*.parquet"))

    output_paths = ingest_and_verify()
    assert ingest_and_verify() == output_paths
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in output_paths
    } == {"SNAPPY"}
    rows = warehouse.table(PRICE.table).select(
        "cusip_id", "inv_source_cd", "inv_source_file_path_txt", "load_ts"
    )
    assert sorted(rows.collect()) == [
        (cusip, "BBG-X", manual_path, datetime(2024, 1, 11, 7, 0, 1)) for cusip in "É森"
    ]


def test_long_file_is_stored_without_losing_rows(warehouse):
    cusips = [f"C{i}" for i in range(2 * LONG_FILE_LINES + 1)]
    load_prices(warehouse, make_price_file(1, cusips))
    assert get_stored_cusips(warehouse) == "".join(sorted(cusips))


def test_compaction_preserves_rows_and_versions_in_single_load(warehouse):
    load_prices(warehouse, make_price_file(1, "AB"))
    load_prices(warehouse, make_price_file(3, "C"))
    table = FeedTable(warehouse, PRICE)
    table.compact()
    load_prices(warehouse, make_price_file(2, "D"))
    assert get_stored_cusips(warehouse) == "C"
    assert table.versions().select("load_no", "file_id").collect() == [(3, 3)]
    load_prices(warehouse, make_price_file(4, "E"))
    assert get_stored_cusips(warehouse) == "E"


def test_ingest_folder_filters_by_prefix_and_rejects_non_utf8_files(
    warehouse, calendar, tmp_path
):
    write_text(tmp_path / "landing" / BOND_PATH, "")
    write_text(tmp_path / "landing" / PRICE_PATH, "")
    (tmp_path / "landing" / PRICE_PATH).write_bytes(
        price_text([price_line("é")]).encode("latin-1")
    )
    outcomes = ingest_folder(
        str(tmp_path / "landing"), calendar, warehouse, prefix="in/bloomberg"
    )
    assert outcomes.select("file_path", "reason").collect() == [
        (PRICE_PATH, "unreadable")
    ]
    assert "\ufffd" in warehouse.table(QUARANTINE_TABLE).first().content


def test_object_keys_match_as_literal_prefixes_within_their_bucket(spark, tmp_path):
    expected = {
        "a/[x]*{1,2}.csv": "odd name",
        "a/é +%41.csv": "accents",
        "a/empty.csv": "",
        "b/c/_d.gz": "below",
    }
    excluded = {
        "a/x1.csv": "not named",
        "../outside.csv": "not ours",
        "../other/a/empty.csv": "other bucket",
    }
    for path, content in (expected | excluded).items():
        write_text(tmp_path / "landing" / path, content)
    keys = [
        *list(expected)[:3],
        "b",
        "../outside.csv",
        "a/*.csv",
        "a/gone:.csv",
        "a/x1.csv/",
        "no/such/folder",
    ]
    rows = [*(("ours", key) for key in keys), ("unknown", "a/x1.csv")]
    store = folders.open_buckets(
        spark, {"ours": str(tmp_path / "landing"), "other": str(tmp_path / "other")}
    )
    files = store.read(
        store.find(spark.createDataFrame(rows, "bucket string, key string"))
    )
    assert sorted(files.select("file_path", "content").collect()) == sorted(
        expected.items()
    )


def test_ingest_folder_loads_hidden_files_and_skips_unchanged_files(
    warehouse, calendar, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "FOLDERS_PER_TASK", 1)
    for cusip, name in zip("ABC", ("_manual/x", "_x", ".x"), strict=True):
        write_text(
            tmp_path / f"landing/in/bloomberg/{name}.240110.1.txt",
            price_text([price_line(cusip)]),
        )
    for _ in range(2):
        outcomes = ingest_folder(
            str(tmp_path / "landing"), calendar, warehouse
        ).collect()
        assert [row.outcome for row in outcomes] == [
            "stored"
        ] * 3 and get_stored_cusips(warehouse) == "ABC"
        monkeypatch.setattr("parlane.jobs.ingest.read_drops", pytest.fail)


@pytest.mark.parametrize("broadcast_files", [0, 10])
def test_file_content_is_not_shuffled(
    spark, warehouse, configure, monkeypatch, broadcast_files
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("parlane.jobs.ingest.BROADCAST_FILES", broadcast_files)
    unreadable_file = drop(3, PRICE_PATH, price_text([price_line(holdings_qty="many")]))
    file_rows = [make_price_file(1, "AB"), make_price_file(2, "CD"), unreadable_file]
    files = create_df(spark, "landing_files", file_rows).checkpoint()
    plan = physical_plan(
        convert_selected_files(
            files, files.filter("file_id = 2"), partial(cleaned_rows, feed=PRICE)
        )
    )
    shuffle_inputs = re.findall(r"Exchange\nInput \[\d+]: (.*)", plan)
    assert shuffle_inputs and not re.search("content|body|line", str(shuffle_inputs))
    load_prices(warehouse, *file_rows)
    assert get_stored_cusips(warehouse) == "CD"


def test_lenient_ingest_clears_rows_when_file_is_redelivered_empty(spark, warehouse):
    def ingest_and_count(*file_rows):
        return ingest_leniently(
            create_df(spark, "landing_files", file_rows), PRICE, None, warehouse
        ).count()

    assert (
        ingest_and_count(
            make_price_file(1, "AB"),
            make_price_file(2, "C", path="bloomberg/undated.txt"),
        )
        == 2
    )
    assert ingest_and_count(make_price_file(3, "")) == 0
    assert warehouse.table("skipped_files").collect() == [
        (2, "bloomberg/undated.txt", "no_file_date")
    ]


def test_load_extracts_overwrites_table_and_reports_invalid_headers(spark, warehouse):
    def make_extract(extract_id, header):
        return {
            "extract_id": extract_id,
            "file_path": "BondEdge/x.csv",
            "content": f"{header}\n{bond_line()}",
        }

    load_extracts(
        create_df(spark, "headed_extracts", [make_extract(1, BOND_HEADER)]),
        BOND,
        warehouse,
        NOON,
    )
    load_extracts(
        create_df(
            spark,
            "headed_extracts",
            [make_extract(2, BOND_HEADER), make_extract(3, "OAS")],
        ),
        BOND,
        warehouse,
        LATER,
    )
    assert warehouse.table("processed_bond").select(
        "extract_id", "load_ts"
    ).collect() == [(2, LATER)]
    assert warehouse.table(REJECTED_EXTRACTS).select(
        "extract_id", "header"
    ).collect() == [(3, ["OAS"])]
