"""Fault injection: fail a job after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from courtline.sources.versions import Versions

INTERRUPTION_MESSAGE = "stopped for the test"


@contextmanager
def stopped_while_writing(table: str) -> Iterator[None]:
    """Fail the first attempt to publish rows to ``table`` and assert that the block raises."""
    original_publish = Versions.publish

    def publish_or_fail(store: Versions, version: int, manifest: dict) -> None:
        if f"/{table}/" in store.path(version) and manifest["parts"]:
            raise InterruptedError(INTERRUPTION_MESSAGE)
        original_publish(store, version, manifest)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INTERRUPTION_MESSAGE
    ):
        patch.setattr(Versions, "publish", publish_or_fail)
        yield
