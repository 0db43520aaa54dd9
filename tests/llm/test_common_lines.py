"""Removal of shared lines against a plain count, over small texts made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from heatwise.llm.common_lines import LineRuns, drop_common_lines

SPACE = " \t\n\v\f\r"
TEXTS = [None, "", "\n", "a\nMenu\nb", " menu \t\nc", "MENU \nmenu", "Ä\nmenu", "ä\nmenu\n", "x\n\nmenu\r\nx", "one line"]


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def without_shared(texts, least):
    lines = [(t or "").split("\n") for t in texts]
    held = Counter(k for own in lines for k in {key(x) for x in own} if k)
    left = [[x for x in own if not key(x) or held[key(x)] < least] for own in lines]
    return [(i, len(own), len(own) - len(kept), "\n".join(kept)) for i, (own, kept) in enumerate(zip(lines, left))]


def docs(spark, texts, ids=None):
    """Documents with a column whose name the operator also uses for itself."""
    return spark.createDataFrame(list(zip(ids or range(len(texts)), texts, ["k"] * len(texts))), "doc_id bigint, text string, line string")


@pytest.mark.parametrize("least, batches", [(2, 1), (3, 6), (6, 2)])
def test_shared_lines_go_from_every_text(spark, least, batches):
    texts = TEXTS + ["long " * 9 + "\n" + "\n".join(map(str, range(20_000))) + "\nmenu"]
    found = drop_common_lines(docs(spark, texts), least, batches=batches).collect()
    assert sorted(map(tuple, found)) == without_shared(texts, least)


def test_rows_without_an_id_and_repeated_rows_count_each(spark):
    found = drop_common_lines(docs(spark, ["a\nb", "a\nb", "a\nc", None], [None, None, 1, 1]), 3).collect()
    assert sorted((r.n_lines, r.n_dropped, r.kept) for r in found) == [(1, 0, ""), (2, 1, "b"), (2, 1, "b"), (2, 1, "c")]
    assert drop_common_lines(docs(spark, [])).count() == 0


def test_runs_are_merged_by_level_and_a_batch_counts_once(spark, tmp):
    runs = LineRuns(spark, f"{tmp}/lines", min_documents=5, buckets=3)
    for i in range(6):
        for _ in range(2):  # the second time changes nothing
            runs.add(docs(spark, [f"shared\nonly {i}"]), f"day {i}")
    levels = [level for level, _, _ in runs.runs().values()]
    assert sorted(levels) == [0, 0, 1]
    again = LineRuns(spark, f"{tmp}/lines", min_documents=5)
    assert [r.line for r in again.common().collect()] == [spark.range(1).select(F.xxhash64(F.lit("shared"))).first()[0]]


def test_common_lines_are_not_counted_again_and_runs_stay_where_they_are(spark, tmp):
    runs = LineRuns(spark, f"{tmp}/lines", min_documents=2, buckets=4)
    runs.add(docs(spark, ["menu", "menu"]), "first")
    runs.add(docs(spark, ["menu\nnew"]), "second")
    second = runs._read(runs.runs()["second"])
    assert second.count() == 1
    batch = second.groupBy("line").count().join(runs._read(runs.runs()["first"]).hint("merge"), "line", "left_anti")
    assert batch._jdf.queryExecution().executedPlan().toString().count("Exchange") == 0
