"""Fixtures for end-to-end job tests."""

import random
from collections.abc import Callable, Sequence
from pathlib import Path

import pytest

from clickloom.streaming.backfill import BATCH_BYTES_SETTING
from tests.support import append_to_table

MIDNIGHT = 1_535_587_200


@pytest.fixture
def odd_log(tmp_path: Path, setting: Callable) -> Callable[..., Path]:
    """``odd_log(table, span, column=choices, ...)`` writes a random log that streams as several micro-batches.

    Events cover ``span`` seconds around midnight, are out of order within and across files, and include
    null timestamps.
    """

    def write_log(
        table: str,
        span: int,
        rows: int = 600,
        finish: Callable = dict,
        **choices: Sequence,
    ) -> Path:
        rng, num_files = random.Random(table), 3
        events = []
        for seq in range(rows):
            ts = (
                MIDNIGHT
                - span // 2
                + seq * span // rows
                - rng.choice([0, 0, 0, 1, 2, 3, span // 10])
            )
            sampled_values = {
                column: rng.choice(values) for column, values in choices.items()
            }
            events.append(
                finish(
                    {"seq": seq, "ts": None if seq % 97 == 0 else ts, **sampled_values}
                )
            )
        for index in range(num_files):
            append_to_table(
                tmp_path,
                table,
                events[index * rows // num_files : (index + 1) * rows // num_files],
            )
        setting(
            BATCH_BYTES_SETTING,
            sum(path.stat().st_size for path in tmp_path.glob("*/*.parquet")) * 3 // 5,
        )
        return tmp_path

    return write_log
