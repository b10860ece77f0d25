"""The filter audit against reference SQL and plain loops."""

import os
from itertools import permutations

import duckdb
import numpy as np
import pytest

from chatlake.llm import filter_audit as fa
from chatlake.llm.jobs import filter_interactions
from compare import assert_same


def test_positional_counts():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 3, 4, 7, 100, 4097):
        words = rng.integers(0, 1 << 32, size, np.uint64).astype(np.uint32)
        assert fa.positional_counts(words).tolist() == [int((words >> np.uint32(i) & np.uint32(1)).sum()) for i in range(32)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data, table)}.parquet')")
    assert_same(filter_interactions(spark, data), con, fa.AUDIT_FILTERS_SQL)


def long_text(*extra):
    """A text of 100 distinct words made up for the test, which passes all filters unless something is added."""
    return " ".join([f"w{i}" for i in range(100)] + list(extra))


def test_odd_rows(spark):
    rows = [
        (1, long_text(), "en"), (5, long_text(), None), (5, long_text(), None), (None, long_text(), "en"), (2, None, "en"), (3, "", ""),
        (4, long_text("#"), "en"), (6, "A" * 300 + long_text(), "en"), (7, "w " * 5000, "fr"), (None, "x\x0by\x1cz", "fr"),
    ]
    docs = spark.createDataFrame([(*r, 0, True) for r in rows], "doc_id long, text string, lang string, failed int, good boolean")
    labels = spark.createDataFrame([(1, 1, 0), (4, 1, 1), (4, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    failed = ["", "E", "E", "E", "A", "AE", "D", "C", "B", "A"]
    found = {(r.part, r.filter_order, r.step): r for r in fa.audit_filters(docs, labels).collect()}
    parts = [r[2] or "" for r in rows]
    assert len(found) == 3 * 120 * 5
    for part in set(parts):
        mine = [(f, r[0]) for f, r, p in zip(failed, rows, parts) if p == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, own in enumerate(order, 1):
                gone = [x for x in left if own in x[0]]
                left = [x for x in left if own not in x[0]]
                row = found[part, order, step]
                assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (len(left), len(gone), sum(i in (1, 4) for _, i in gone), sum(i == 4 for _, i in gone))
                assert (row.redundant, row.unique_fails) == (sum(own in f for f, _ in mine) - len(gone), sum(f == own for f, _ in mine))
                total[own] += len(gone)
        assert all(found[part, order, step].shapley == total[order[step - 1]] for p, order, step in found if p == part)
    assert fa.audit_filters(docs.limit(0), labels).collect() == []
