"""Fault injection for simulating a job crash at a specific table write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillroll.sources.tables import Table


@contextmanager
def stopped_at(table_name: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the named table is written, and assert that the enclosed job raises it."""
    original_write = Table._write

    def failing_write(table: Table, *args, **kwargs):
        is_target = table.path.endswith(f"/{table_name}")
        result = (
            original_write(table, *args, **kwargs)
            if after_writing or not is_target
            else None
        )
        if is_target:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield
