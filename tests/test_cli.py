"""End-to-end tests for the command-line interface."""

import uuid

import pytest

from clickloom.cli import main
from clickloom.jobs.behavior import sql
from clickloom.jobs.commerce.queries import AUGUST_PARAMS_JSON
from clickloom.jobs.directory import discover_queries
from clickloom.jobs.ml.recommender import Recommender
from clickloom.streaming.job import StreamJob
from tests.support import assert_matches_sql, assert_rows, data_dir

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys() and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_run_writes_query_result(spark, tmp_path):
    main(
        [
            "run",
            "hourly_traffic",
            "--data",
            data_dir("sf0.001"),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), sql.HOURLY_TRAFFIC, data_dir("sf0.001")
    )


def test_stream_accepts_source_window_and_top_n_options_and_resumes(
    spark, tmp_path, caplog
):
    command = f"stream hot_items --source {tmp_path}/in --format csv --folder {tmp_path}/job --delay 0".split()
    command += "--set size=120 slide=60 places=1".split()
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "1,7,3,pv,100\n2,7,3,pv,101\n3,8,3,pv,130\nnot a record\n"
    )
    main(command)
    job = StreamJob(spark, f"{tmp_path}/job")
    assert_rows(job.read("rankings"), [(120, 1, 7, 2)])

    (tmp_path / "in" / "b.csv").write_text("4,9,3,pv,61\n")
    for _ in range(2):
        main([*command, "--final"])
    assert_rows(job.read("rankings"), [(120, 1, 7, 2), (180, 1, 7, 2), (240, 1, 8, 1)])
    assert "1 events came too late" in caplog.text
    with pytest.raises(SystemExit):
        main(command)


def test_logins_with_same_timestamp_preserve_input_order(spark, tmp_path, inbox):
    nonconsecutive_failures = "".join(
        f"{user},,{status},100\n"
        for user in range(20)
        for status in ("fail", "success", "fail")
    )
    (inbox / "a.csv").write_text(nonconsecutive_failures + "77,,fail,100\n" * 2)
    main(
        f"stream login_failures --source {inbox} --format csv --folder {tmp_path}/job --final".split()
    )
    assert_rows(
        StreamJob(spark, f"{tmp_path}/job").read("alerts").select("user_id"), [(77,)]
    )


def test_blacklist_is_configurable(spark, tmp_path, inbox):
    (inbox / "a.log").write_text("10.0.0.1 bot\n10.0.0.2 ann\n")
    main(
        f'stream blacklist_filter --source {inbox} --folder {tmp_path}/job --set blacklist=["bot"]'.split()
    )
    assert_rows(
        StreamJob(spark, f"{tmp_path}/job").read("passed").select("line"),
        [("10.0.0.2 ann",)],
    )


def test_score_applies_saved_ensemble_to_new_data(spark, table, tmp_path):
    main(
        f"train ensemble --input {data_dir('sf0.001')}/labeled_points.parquet --model {tmp_path}/model".split()
    )
    rows = enumerate([[1.0] * 12, [1.0] * 11 + [None], [], None])
    table("sample_id bigint, features array<double>", rows).write.parquet(
        f"{tmp_path}/new"
    )
    main(
        f"score --model {tmp_path}/model --input {tmp_path}/new --threshold 1 --output {tmp_path}/out".split()
    )
    scored = spark.read.parquet(f"{tmp_path}/out").selectExpr(
        "status", "logistic_score BETWEEN 0 AND 1", "verdict"
    )
    assert_rows(scored, [("scored", True, 0), *[("rejected", None, None)] * 3])


def test_recommend_uses_saved_rating_model(spark, table, tmp_path, inbox):
    users = table("user_id bigint, user_factors array<double>", [(1, [2.0])])
    products = table(
        "product_id bigint, product_factors array<double>",
        [(7, [3.0]), (8, [2.0]), (9, [1.0])],
    )
    Recommender(users, products).save(f"{tmp_path}/model")
    (inbox / "ratings").write_text("1,7,5.0")
    main(
        f"recommend --model {tmp_path}/model --input {inbox} --places 1 --output {tmp_path}/out".split()
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [(1, 1, 8, 4.0)])


def test_printed_task_id_matches_report_rows(spark, tmp_path, capsys):
    main(
        [
            "task",
            "areas",
            "--data",
            data_dir("sf0.001"),
            "--parameters",
            AUGUST_PARAMS_JSON,
            "--reports",
            str(tmp_path),
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/area_top_products")
    assert_rows(
        report_df.select("task_id").distinct(), [capsys.readouterr().out.split()]
    )


def test_access_log_is_cleaned_and_ranked(tmp_path, capsys):
    # Synthetic log line.
    (tmp_path / "raw.log").write_text(
        "2018-08-29 10:00:00,http://a.example/video/4711,5,10.1.2.3\n"
    )
    main(
        f"clean-access-log --input {tmp_path}/raw.log --output {tmp_path}/log --domain http://a.example/".split()
    )
    main(f"top-videos --input {tmp_path}/log --day 20180829 --by-city".split())
    assert "4711" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            "stream hot_items --source a --folder b --set size=100 slide=30",
            "multiple of slide",
        ),
        (
            "stream hot_items --source a --folder b --set colour=red",
            "no parameter colour",
        ),
        (
            "stream blacklist_filter --source a --folder b",
            "needs a value for blacklist",
        ),
        ("deliver --source a --folder b", "at least one sink"),
        ("stream reconciliation --source a --folder b", "one source for each"),
        (
            "stream hot_items --source kafka://broker.example:9092/views --folder b",
            "must be csv or json",
        ),
        ("run hot_items --data nowhere", "nowhere/user_behavior.parquet"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err
