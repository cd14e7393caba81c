"""End-to-end CLI test of the daily production workflow, using synthetic input files."""

from __future__ import annotations

from datetime import date, datetime

from parlane.cli import main
from parlane.sinks.delivery_files import OUTGOING
from tests import builders
from tests.builders import (
    BOND_HEADER,
    BOND_PATH,
    PRICE_PATH,
    bond_line,
    bond_text,
    price_line,
    price_text,
    write_text,
)


def test_pipeline_runs_from_ingestion_to_delivery(spark, tmp_path, capsys):
    tables_dir, landing_dir, output_dir = (
        tmp_path / name for name in ("tables", "landing", "output")
    )
    input_tables = {
        "trading_calendar": builders.calendar_rows(),
        "bond_analytics": [builders.bond(date(2024, 1, 9), "OLD")],
        "security_prices": [builders.price(date(2024, 1, 9), "OLD")],
        "export_requests": [
            builders.request(77, datetime(2024, 1, 1), current_date="2024-01-10")
        ],
    }
    for name, rows in input_tables.items():
        builders.write_rows(tables_dir / f"{name}.parquet", name, rows)
    write_text(landing_dir / BOND_PATH, bond_text([bond_line()]))
    write_text(landing_dir / PRICE_PATH, price_text([price_line()]))
    write_text(
        tmp_path / "extracts/BondEdge/one.csv", f"{BOND_HEADER}\n{bond_line()}\n"
    )

    def run_cli(command, *args):
        main(
            [
                command,
                "--tables",
                str(tables_dir),
                "--output",
                str(output_dir),
                "--database",
                "desk",
                *map(str, args),
            ]
        )
        return capsys.readouterr().out

    def read_delivery(day):
        return (output_dir / OUTGOING / f"DailyFSAttr_202401{day}.csv").read_text()

    run_cli("import-history")
    assert run_cli("ingest", "--input", landing_dir).count("|stored ") == 2
    run_cli("compact")
    assert "exported" in run_cli("export", "--run-date", "2024-01-11")
    assert "20240110,AAA111111,0.99500000," in read_delivery(11)
    for _ in range(2):
        run_cli("backfill", "--start", "2024-01-09", "--end", "2024-01-10", "--resume")
    assert spark.table("desk.delivery_audit").count() == 2
    assert "20240109,OLD,1.00000000," in read_delivery(10)
    assert "no_bond_data" in run_cli("serve")

    write_text(
        landing_dir / "manual" / PRICE_PATH,
        price_text([price_line(price_close_amt="98")]),
    )
    run_cli("watch", "--input", landing_dir)
    assert "20240110,AAA111111,0.98000000," in read_delivery(11)
    assert "BBG-X" in run_cli(
        "sql", "SELECT inv_source_cd FROM current_price_rows", "--text"
    )

    for table_name in ("export_runs", "delivery_audit"):
        spark.sql(f"DROP TABLE desk.{table_name}")
    audit_sql = "SELECT output_file_name FROM desk.export_runs JOIN desk.delivery_audit USING (run_dt, version)"
    assert run_cli("sql", audit_sql).count("DailyFSAttr_20240111.csv") == 2

    write_text(landing_dir / PRICE_PATH, price_text([price_line(price_close_amt="97")]))
    notification = builders.notification(1, builders.notification_payload(PRICE_PATH))
    builders.write_rows(
        tmp_path / "notices/1.parquet", "arrival_events", [notification]
    )
    run_cli(
        "follow",
        "--notices",
        tmp_path / "notices",
        "--bucket",
        "example-bucket",
        landing_dir,
    )
    assert "20240110,AAA111111,0.97000000," in read_delivery(11)

    run_cli("track", "--notices", tmp_path / "notices")
    spark.sql("DROP VIEW desk.last_known_prices")
    assert "|AAA111111|2024-01-10|97.0 " in run_cli(
        "sql", "SELECT * FROM desk.last_known_prices"
    )

    run_cli("ingest-lenient", "--input", landing_dir)
    run_cli("combined", "--input", tmp_path / "extracts", "--run-date", "2024-01-11")
    expected_counts = {
        "bond_analytics_lenient": 1,
        "processed_bond": 1,
        "processed_price": 0,
        "final_output": 1,
    }
    expected_counts |= {"feed_readiness": 2, "price_alerts": 0, "arrival_counts": 1}
    assert {
        name: spark.table(f"desk.{name}").count() for name in expected_counts
    } == expected_counts

    named_table_args = [
        "--named",
        "desk.bond_analytics",
        "desk.security_prices",
        "trading_calendar",
    ]
    main(
        [
            "export",
            *named_table_args,
            "--output",
            str(tmp_path / "elsewhere"),
            "--run-date",
            "2024-01-11",
        ]
    )
    assert (
        tmp_path / "elsewhere" / OUTGOING / "DailyFSAttr_20240111.csv"
    ).read_text() == read_delivery(11)

    main(
        [
            "query",
            "feed_presence",
            "--tables",
            str(tables_dir),
            "--save",
            str(tmp_path / "presence"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "presence"))
        .filter("status = 'ready'")
        .count()
        == 1
    )
