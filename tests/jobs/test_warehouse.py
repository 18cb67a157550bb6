"""Tests for the warehouse jobs."""

from datetime import datetime

import pytest

from clickloom.jobs.warehouse import loads, sql
from clickloom.sources.catalog import Warehouse
from tests.support import assert_rows, data_dir

EDGE_CASE_ORDERS = [
    (1, 1, 5.0, datetime(2020, 3, 1, 23, 59), None),
    (2, 1, 5.0, datetime(2020, 2, 23), None),
    (3, 2, 5.0, datetime(2020, 2, 22), None),
    (4, 9, 5.0, None, None),
    (5, None, float("nan"), datetime(2020, 3, 1), "1-URGENT"),
]


def test_load_user_purchases_is_idempotent(spark, tmp_path):
    (tmp_path / "users.tsv").write_text("1\t\n2\t30\n")
    (tmp_path / "purchases.tsv").write_text("1\t7\t\n1\t7\t\n\t8\t5\n3\t9\t5\n")
    warehouse = Warehouse(spark, "loaded_twice", f"{tmp_path}/warehouse")
    for _ in range(2):
        loads.load_user_purchases(
            warehouse, f"{tmp_path}/users.tsv", f"{tmp_path}/purchases.tsv"
        )
    assert_rows(spark.table("loaded_twice.user_purchases"), [(1, None, 7, None)] * 2)


def test_append_json_batch_preserves_existing_files(spark, tmp_path):
    (tmp_path / "first.json").write_text('{"id": 9007199254740993, "name": ""}\n')
    (tmp_path / "second.json").write_text('{"id": 2}\n')
    loads.append_json_batch(spark, f"{tmp_path}/first.json", f"{tmp_path}/table", None)
    existing_files = {
        path: path.read_bytes() for path in tmp_path.glob("table/*.parquet")
    }
    loads.append_json_batch(
        spark, f"{tmp_path}/second.json", f"{tmp_path}/table", "id bigint, name string"
    )
    assert existing_files and all(
        path.read_bytes() == content for path, content in existing_files.items()
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/table"), [(9007199254740993, ""), (2, None)]
    )
