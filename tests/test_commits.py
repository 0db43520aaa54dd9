"""The log of commits that stored tables of parts follow."""

from heatwise.sources.commits import CommitLog


def test_a_part_counts_from_its_commit_on(spark, tmp):
    log = CommitLog(spark, f"{tmp}/commits")
    assert log.parts() == {}
    log.commit({"a": "1", "b": "2"})
    log.commit({"a": "3"}, drop=["b"])
    log.commit({})
    assert log.parts() == {"a": "3"}
