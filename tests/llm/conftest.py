"""Fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import Rows


@pytest.fixture
def texts(table: Callable[..., DataFrame]) -> Callable[[Rows], DataFrame]:
    """``texts(rows)`` builds a ``doc_id, text`` DataFrame plus columns that collide with operators' internal names."""
    return lambda rows: table("doc_id bigint, text string", rows).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )
