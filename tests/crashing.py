"""Fault injection: fail a job after it writes its files but before it commits them to the table."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from frostdock.sources.files import HadoopDirectory

STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_changing(table_path: object) -> Iterator[None]:
    """Inject a failure just before a commit to ``table_path`` and assert that the job raises it."""
    original_publish = HadoopDirectory.publish_text

    def publish_or_fail(directory: HadoopDirectory, name: str, text: str) -> None:
        if directory.path == f"{table_path}/_versions":
            raise RuntimeError(STOP_MESSAGE)
        original_publish(directory, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        patch.setattr(HadoopDirectory, "publish_text", publish_or_fail)
        yield
