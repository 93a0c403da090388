"""Tests for file writes under task failures and retries."""

import pytest

from kerbside.llm.storage import open_file, published


def test_failed_task_leaves_no_visible_file_and_retry_overwrites_output(tmp_path):
    uri = f"file:{tmp_path}/shard 1.gz"
    with pytest.raises(OSError, match="lost"), published(uri) as file:
        file.write(b"half")
        raise OSError("lost")
    assert [
        path.name for path in tmp_path.iterdir() if not path.name.startswith(".")
    ] == []

    for content in (b"first attempt", b"second"):
        with published(uri) as file:
            file.write(content)
    with open_file(uri) as file:
        assert file.read() == b"second"
