"""Fault injection for simulating a job crash at publish time."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from seatwright.sources.files import FileSystemClient


@contextmanager
def stopped(after_publishing: bool = False):
    """Inject a failure just before or after the job's first publish and assert that it raises."""
    original_publish = FileSystemClient.publish

    def fail_on_publish(fs: FileSystemClient, path: str, text: str) -> None:
        if after_publishing:
            original_publish(fs, path, text)
        raise OSError("simulated stop")

    with patch.object(FileSystemClient, "publish", fail_on_publish), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
