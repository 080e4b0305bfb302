"""Tests for reading and writing query results partitioned by day."""

from datetime import date

from skytally.sources.results import read_result, write_result
from tests.building import list_data_files
from tests.comparing import assert_same_rows
from tests.measuring import stages_run

FRIDAY, SATURDAY, SUNDAY = (date(2022, 10, day) for day in (28, 29, 30))
RESULT_SCHEMA = "day date, airline_name string"


def publish(spark, folder, rows, days):
    write_result(
        spark.createDataFrame(rows, RESULT_SCHEMA), str(folder), "answer", days
    )
    return read_result(spark, str(folder), "answer", RESULT_SCHEMA)


def test_overwrite_runs_same_number_of_stages_as_initial_write(spark, tmp_path):
    with stages_run(spark) as initial_stages:
        publish(spark, tmp_path, [(SATURDAY, "aurora")], [SATURDAY])
    with stages_run(spark) as overwrite_stages:
        stored_df = publish(spark, tmp_path, [(SATURDAY, "aurora")], [SATURDAY])
    assert len(overwrite_stages) == len(initial_stages)
    assert stored_df.collect() == [(SATURDAY, "aurora")]


def test_overwrites_or_clears_only_requested_day_partitions(spark, tmp_path):
    days = [FRIDAY, SATURDAY, SUNDAY]
    publish(spark, tmp_path, [(day, "aurora") for day in days], days)
    friday_files = list_data_files(tmp_path / "answer" / f"day={FRIDAY}")
    for rows in ([(SATURDAY, None)] * 2, [], [(SUNDAY, "borealis")]):
        assert_same_rows(
            publish(spark, tmp_path, rows, [SATURDAY, SUNDAY]).collect(),
            [(FRIDAY, "aurora"), *rows],
        )
    assert friday_files and friday_files < list_data_files(tmp_path)
