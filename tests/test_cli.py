"""The command line runs the build and writes its stage outputs."""

from __future__ import annotations

import os

from golden import GRAM1, GRAM2, GRAM3, write_corpus
from wordcast.__main__ import main
from wordcast.plans.resumable import stage_folders


def test_build_and_top_commands(spark, tmp_path, capsys):
    folder = write_corpus(spark, str(tmp_path / "corpus"), {1: GRAM1, 2: GRAM2, 3: GRAM3})
    main(["check", "--corpora", folder])
    assert "passed" in capsys.readouterr().out
    out = str(tmp_path / "build")
    main(["build", "--corpora", folder, "--out", out])
    assert all(stage_folders(spark, out).values())
    top = str(tmp_path / "top")
    main(["top", "--corpora", folder, "--out", top, "--k", "2"])
    rows = spark.read.parquet(top).collect()
    assert {(r.w1, r.w2, r.rank, r.w3) for r in rows if (r.w1, r.w2) == ("a", "b")} == \
        {("a", "b", 1, "c"), ("a", "b", 2, "a")}
    assert os.path.isdir(top)
