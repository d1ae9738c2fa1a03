"""Stopping a job at a chosen point, as a lost machine would."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from tillwatch.sources.tables import Table


@contextmanager
def stopping_at(table_name: str, after_write: bool = False) -> Iterator[None]:
    """Expect the block to stop when it first changes the named table: just before the change, or just after."""

    def stopping(write: Callable[..., None]) -> Callable[..., None]:
        def write_or_stop(table: Table, *arguments, **options) -> None:
            if table.spec.name != table_name or after_write:
                write(table, *arguments, **options)
            if table.spec.name == table_name:
                raise RuntimeError("stopped by the test")

        return write_or_stop

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        for write in (Table.replace, Table.put, Table.upsert):
            patch.setattr(Table, write.__name__, stopping(write))
        yield
