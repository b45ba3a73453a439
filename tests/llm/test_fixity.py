"""The audit finds exactly the records in which two replicas differ."""

from skuflow.llm.fixity import RANGE_BYTES, ReplicaTree, audit

SCHEMA = "file string, offset long, payload binary"


def found(spark, a, b):
    trees = [ReplicaTree(spark.createDataFrame(rows, SCHEMA)) for rows in (a, b)]
    return {tuple(r) for r in audit(*trees).collect()}


def test_differences(spark):
    # Made-up records, some far apart, some odd.
    rows = [(f"f{i % 3}", i * RANGE_BYTES // 7, f"record {i}".encode()) for i in range(60)]
    rows += [("far", RANGE_BYTES << 20, b"x"), (None, None, b"y"), ("odd", None, None), ("f0", 0, b"second here")]
    other = [r for r in rows if r != rows[5]] + [("new", 3, b"z")]
    other[7] = (*other[7][:2], b"changed")
    other[-3] = ("odd", None, b"")
    assert found(spark, rows, rows[::-1]) == set()
    assert found(spark, rows, other) == {
        (*rows[5][:2], "lost"),
        ("new", 3, "extra"),
        (*other[7][:2], "changed"),
        ("odd", None, "changed"),
    }


def test_copies_and_no_rows(spark):
    rows = [("f", 0, b"x")] * 3
    assert found(spark, rows, rows[:2]) == {("f", 0, "changed")}
    assert found(spark, rows, []) == {("f", 0, "lost")}
    assert found(spark, [], []) == set()
