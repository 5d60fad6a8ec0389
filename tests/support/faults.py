"""Fault injection helpers that fail a job at a chosen commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

import pytest

from innledger.sources.folders import Folder

_ORIGINAL_CREATE_TEXT = Folder.create_text
# Maps a path substring to whether to fail after the commit. Multiple tests may inject faults concurrently.
_pending_faults: dict[str, bool] = {}
_lock = Lock()


@contextmanager
def stopped_at(path_part: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the first commit under a matching path and assert the block raises it."""
    with _lock:
        _pending_faults[path_part] = after
        Folder.create_text = _create_text_or_fail
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        with _lock:
            del _pending_faults[path_part]
            Folder.create_text = (
                _create_text_or_fail if _pending_faults else _ORIGINAL_CREATE_TEXT
            )


def _create_text_or_fail(folder: Folder, name: str, text: str) -> None:
    fail_after_flags = [
        after
        for path_part, after in _pending_faults.copy().items()
        if path_part in folder.path
    ]
    if all(fail_after_flags):
        _ORIGINAL_CREATE_TEXT(folder, name, text)
    if fail_after_flags:
        raise OSError("stopped by the test")
