"""Text files read back as lines keep their order, whatever the file splits."""

from __future__ import annotations

import os
import tempfile

from roadgaze.sources.text import read_text_lines


def test_line_order_survives_small_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {}
    for name, n in (("c0_orig", 5003), ("c1_orig", 7), ("c2_orig", 1)):
        lines = [f"{name[1]},img_{i}.jpg,{i % 256} {(i * 7) % 256}" for i in range(n)]
        if name == "c1_orig":
            lines[3] = ""
        files[name] = lines
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        df = read_text_lines(spark, os.path.join(folder, "*"))
        assert df.rdd.getNumPartitions() > 3
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({r.line_id for r in rows if r.file.endswith("c0_orig")}) == 5003
    for name, lines in files.items():
        mine = sorted((r.line_id, r.value) for r in rows if r.file.endswith(name))
        assert [v for _, v in mine] == lines
