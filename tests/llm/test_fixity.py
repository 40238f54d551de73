"""Merkle comparison of small archives; the damage is made up for the tests."""

from pestgrid.llm import fixity


def test_only_differing_records_are_reported(spark):
    rows = [(f"a{i % 3}", 100_000 * i, f"record {i}") for i in range(120)] + [("a0", 5, "twice"), ("a0", 5, "twice"), (None, None, None)]
    other = [r for r in rows if r[1] != 300_000]
    other = [(a, o, "broken" if o == 700_000 else c) for a, o, c in other] + [("a1", 7, "new")]
    other.remove(("a0", 5, "twice"))
    tree = lambda x: fixity.build_tree(spark.createDataFrame(x, "archive string, offset long, content string"))
    one = tree(rows)
    found = sorted(map(tuple, fixity.compare(one, tree(other)).collect()))
    assert found == [("a0", 5, "changed"), ("a0", 300_000, "missing"), ("a1", 7, "extra"), ("a1", 700_000, "changed")]
    assert fixity.compare(one, tree(rows[::-1])).count() == 0
    assert fixity.compare(one, tree([])).count() == 122
