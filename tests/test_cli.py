import pytest

from loadwright.cli import discover_queries, main
from loadwright.plans.indicators.sql import LOADED_INDICATORS
from loadwright.plans.localities.sql import LOADED_LOCALITIES
from loadwright.plans.migration.queries import applications
from loadwright.plans.migration.sql import REPORT
from loadwright.plans.migration.transfer import export_table
from loadwright.workspace import scratch_database
from tests.compare import assert_matches_sql


@pytest.fixture
def db(spark) -> str:
    return scratch_database(spark)


def run(command_line: str) -> None:
    main(command_line.split())


def test_load_users_and_build_indicators(spark, odd_dir, db, caplog):
    run(
        f"load-users --responses {odd_dir}/user_responses.parquet --users {db}.u --rejects {db}.r"
    )
    run(f"build-indicators --users {db}.u --indicators {db}.i")
    assert_matches_sql(
        spark.table(f"{db}.i").drop("indicator"), odd_dir, LOADED_INDICATORS
    )
    assert (
        "pull 8 is not loaded" in caplog.text and caplog.text.count("first_name") == 3
    )


def test_load_localities(spark, odd_dir, db):
    run(
        f"load-localities --state-responses {odd_dir}/state_responses.parquet"
        f" --city-responses {odd_dir}/city_responses.parquet --table {db}.l --rejects {db}.r"
    )
    localities_df = spark.sql(
        f"SELECT country, id, city, state, state_code FROM {db}.l"
    )
    assert_matches_sql(localities_df, odd_dir, LOADED_LOCALITIES)


def test_import_exports_and_reconcile(spark, odd_dir, tmp_path, db):
    for side, df in zip("st", applications(spark, odd_dir)):
        export_table(df, f"{tmp_path}/{side}")
    table_args = f"--source {db}.s --target {db}.t"
    run(
        f"import-exports --source-csv {tmp_path}/s --target-csv {tmp_path}/t {table_args}"
    )
    run(f"reconcile {table_args} --output {db}.report")
    assert_matches_sql(spark.table(f"{db}.report"), odd_dir, REPORT)


def test_batch_and_streaming_payment_ingestion(spark, tmp_path, db):
    drop_dir = tmp_path / "inbox" / "20240109T070000_1"
    drop_dir.mkdir(parents=True)
    (tmp_path / "p.csv").write_text("Amount\n1.5\n")
    (drop_dir / "p.csv").write_text("Fee\n2\n")
    common_args = f"--file-name p.csv --table {db}.p"
    run(f"take-payments --folder {tmp_path} {common_args} --run-time 2024-01-08T07:00")
    assert spark.table(f"{db}.p").first().asDict() == {"amount": 1.5}
    run(
        f"watch-payments --inbox {drop_dir.parent} {common_args} --archive-base {tmp_path}"
        f" --unreadable {db}.unreadable --checkpoint {tmp_path}/progress --drain"
    )
    assert spark.table(f"{db}.p").first().asDict() == {"fee": 2}


def test_queries_are_listed_and_run_by_name(spark, odd_dir, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    run(f"query population_count --data-dir {odd_dir}")
    assert "63" in capsys.readouterr().out
