"""End-to-end tests that run the data lake jobs through the CLI."""

from goalmart import catalog
from goalmart.cli import main
from goalmart.literacy import RATE, TARGET_UPDATE
from tests.comparing import assert_rows
from tests.samples import (
    add_parquet_file,
    make_event_body,
    make_valid_sources,
    write_csv_sources,
)


def test_all_jobs_run_end_to_end(lake, tmp_path, capsys):
    def run_cli(*args) -> str:
        assert main([*map(str, args), "--lake", lake.root]) == 0
        return capsys.readouterr().out

    sources_dir = write_csv_sources(tmp_path / "csv", make_valid_sources())
    assert "painel_nacional" in run_cli("daily", "--sources", sources_dir)
    assert "false" not in run_cli("audit", "--sources", sources_dir)
    # Two states are too few for a national ranking.
    assert main(["accept", "--lake", lake.root]) == 1

    # Create a synthetic CSV delivery and two synthetic events.
    deliveries_dir = tmp_path / "deliveries"
    inbox_dir = tmp_path / "streaming_raw"
    deliveries_dir.mkdir()
    inbox_dir.mkdir()
    (deliveries_dir / "revisão 1.csv").write_text(
        f"id_municipio,ano,serie,rede,{RATE}\n001,2024,2,3,64\n"
    )
    (inbox_dir / "a.json").write_text(make_event_body("002", 30.0))
    (inbox_dir / "b.json").write_text(
        make_event_body("002", 31.0, event_type=TARGET_UPDATE)
    )

    assert "revisão 1.csv" in run_cli("review", "--inbox", deliveries_dir, "--limit", 3)
    run_cli("deliveries", "--inbox", deliveries_dir)
    run_cli("backfill", "--year", 2024)
    assert_rows(
        lake.read(catalog.MUNICIPAL_SCORECARD).where("ano = 2024").select(RATE),
        [(64.0,), (90.0,)],
    )
    run_cli("gold")
    assert_rows(
        lake.read(catalog.MUNICIPAL_SCORECARD).where("ano = 2024").select(RATE),
        [(64.0,), (90.0,)],
    )

    run_cli("consume", "--inbox", inbox_dir, "--once")
    assert len(list((tmp_path / "streaming_processed").iterdir())) == 2
    register_dir = add_parquet_file(
        tmp_path / "register", [("002", "BB")], "id_municipio string, sigla_uf string"
    )
    run_cli("follow", "--register", register_dir, "--once")
    assert_rows(lake.read(catalog.TARGET_ALERTS).select("diferenca_meta"), [(-40.0,)])
    run_cli("stream", "--inbox", inbox_dir, "--once")
    assert_rows(
        lake.read(catalog.LIVE_SCORECARD)
        .where("rate_source = 'stream'")
        .select("diferenca_meta"),
        [(-1.0,)],
    )
    assert "2024-03-01" in run_cli("compact")
    run_cli("fold-events")
    assert_rows(
        lake.read(catalog.HYBRID_SCORECARD)
        .where("rate_source = 'stream'")
        .select("diferenca_meta"),
        [(-1.0,)],
    )
    assert "volume_baixo" in run_cli("health", "--inbox", inbox_dir)


def test_failed_job_exits_with_status_one_and_logs_cause(lake, caplog):
    assert main(["quality", "--lake", lake.root]) == 1
    assert "meta_brasil" in caplog.text
    assert main(["gold", "--lake", lake.root]) == 1


def test_new_source_is_profiled_with_inferred_types(spark, tmp_path, capsys):
    (tmp_path / "new.csv").write_text("pupils,school\n1,a\n2,NA\n3,b\n10,b\n")
    assert main(["profile", str(tmp_path / "new.csv")]) == 0
    assert {"bigint", "1.75", "4.75", "25.0"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )


def test_named_query_is_listed_and_writes_all_rows(
    spark, small_tables, tmp_path, capsys
):
    assert main(["list"]) == 0
    assert "key_overlap: " in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "key_overlap",
                "--data",
                small_tables,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
