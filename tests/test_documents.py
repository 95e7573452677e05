"""Records and counts of document text."""

from __future__ import annotations

import time
from collections import Counter

from wordcast.operators.records import records_from_text_all

DOCUMENTS = "doc_id long, text string"


def test_a_long_text_takes_time_by_its_length(spark):
    words = [f"w{i % 1000}" for i in range(200_000)]  # made up
    docs = spark.createDataFrame([(1, " ".join(words))], DOCUMENTS)
    started = time.monotonic()
    found = records_from_text_all(docs).selectExpr("count(*)", "sum(pos)", "max(ngram)").first()
    assert time.monotonic() - started < 60
    n = len(words)
    assert found[:2] == (3 * n - 3, sum(k * (k - 1) // 2 for k in (n, n - 1, n - 2)))
    assert found[2] == "w999 w0 w1"
