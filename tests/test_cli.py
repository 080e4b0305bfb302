import pytest

from skytally import cli
from skytally.plans.index import QUERIES
from skytally.streaming.boards import latest_positions_table, live_leaderboard_table
from tests.building import NOON, write_dump, make_poll


def test_end_to_end_from_dumps_to_report(spark, tmp_path, capsys):
    def run_cli(command):
        cli.main(command.replace("./", f"{tmp_path}/").split(), spark)
        return capsys.readouterr().out

    write_dump(
        tmp_path / "dumps", "airlines", [{"seq": 1, "icao": "AUR", "name": "Aurora"}]
    )
    write_dump(tmp_path / "dumps", "airports", [])
    write_dump(
        tmp_path / "dumps", "flights", [make_poll("A", NOON, airline_icao="AUR")]
    )

    run_cli("collect ./dumps ./snapshots")
    run_cli("ship ./snapshots ./topic ./oversized --progress ./progress")
    run_cli("ingest ./topic ./table --progress ./progress --zone Pacific/Auckland")
    assert "aurora" in run_cli("report ./table --day 2022-10-30")
    assert "aurora" not in run_cli("report ./table --day 2022-10-29")

    run_cli("follow-topic ./topic ./board --job leaderboard --progress ./progress")
    run_cli("follow-polls ./dumps ./map --job latest --progress ./progress")
    assert live_leaderboard_table(f"{tmp_path}/board").read(spark).count() == 1
    assert latest_positions_table(f"{tmp_path}/map").read(spark).count() == 1


@pytest.mark.parametrize("job", ["collect", "enrich", "routes", "traffic", "inbound"])
def test_streaming_jobs_start_from_cli(spark, tmp_path, job):
    for kind, rows in (
        ("airlines", []),
        ("airports", []),
        ("flights", [make_poll("A", NOON)]),
    ):
        write_dump(tmp_path, kind, rows)
    cli.main(
        [
            "follow-polls",
            str(tmp_path),
            f"{tmp_path}/out",
            "--job",
            job,
            "--progress",
            f"{tmp_path}/at",
        ],
        spark,
    )
    assert (tmp_path / "at" / job / "commits" / "0").exists()


def test_query_save_writes_all_rows(spark, small_data, tmp_path):
    cli.main(
        ["query", "q1_busiest_airline", small_data, "--save", f"{tmp_path}/board"],
        spark,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/board").count()
        == QUERIES["q1_busiest_airline"](spark, small_data).count()
    )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(capsys.readouterr().out.split()) >= set(QUERIES)
