"""Written tables keep their versions; the newest complete one is current."""

from __future__ import annotations

import os
import tempfile

from tillscope.storage import newest_table, qualified, table_path, write_table


def test_newest_complete_version_is_current(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = write_table(spark.range(3), path)
    write_table(first.where("id > 0"), path)  # a table may be rewritten from itself
    os.mkdir(f"{path}/{'9' * 20}-stopped")  # a write that never finished
    assert first.count() == 3
    assert newest_table(spark, path).count() == 2


def test_paths_name_their_file_system(spark):
    assert table_path(spark, "x").startswith("file:/")
    assert qualified(spark, "/a/b/") == "file:/a/b" and qualified(spark, "file:///a") == "file:/a"
