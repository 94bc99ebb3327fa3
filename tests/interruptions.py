"""Helpers for simulating a crash during a table write and comparing the resulting table state."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from pricemill.sources.tables import Table
from pricemill.sources.warehouse import Warehouse
from tests.builders import collect_tuples


@contextmanager
def stop_while_writing(table: Table) -> Iterator[None]:
    """Expect the enclosed job to write to ``table``, and fail it after the files are written but before the commit."""
    original_publish = Table._publish

    def publish_or_fail(self: Table, *args: object) -> None:
        if self is table:
            raise RuntimeError("made-up crash")
        original_publish(self, *args)

    with mock.patch.object(Table, "_publish", publish_or_fail), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield


def snapshot_tables(warehouse: Warehouse, *table_names: str) -> dict[str, list[tuple]]:
    """Collect the rows of the given tables, excluding the IDs, timestamps and paths that vary between runs."""
    nondeterministic_columns = (
        "execution_timestamp",
        "applied_timestamp",
        "log_id",
        "modified_ns",
        "landing",
    )
    return {
        name: collect_tuples(
            warehouse.tables[name].read().drop(*nondeterministic_columns)
        )
        for name in table_names
    }
