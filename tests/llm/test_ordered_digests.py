"""Folds over the ordered rows of a group."""

from ledgerlens.llm.ordered_digests import fold_groups, in_order


class Joined:
    """Joins a group's words."""

    def __init__(self):
        self.words = []

    def add(self, rows):
        self.words += [f"{row.at}{row.word}" for row in rows]

    def result(self):
        return " ".join(self.words), len(self.words)


def test_groups_are_folded_row_by_row_across_batches(spark):
    """Groups longer and shorter than a batch, NULL words and numbers, repeated rows, rows without group and large ids."""
    rows = [(k, at, w) for k, n in ((1, 1), (2, 5), (2 ** 60 + 1, 2)) for at, w in enumerate("abcde"[:n])]
    rows += [(None, 0, "x"), (None, 1, "y"), (3, None, None), (3, 7, "z"), (3, 7, "z")]
    table = in_order(spark.createDataFrame(rows, "k long, at long, word string").coalesce(1), "k", "at")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "2")
    try:
        found = {r["k"]: (r["words"], r["n"]) for r in fold_groups(table, "k", Joined, "k long, words string, n long").collect()}
    finally:
        spark.conf.set(size, before)
    assert found.pop(3)[1] == 3
    assert found == {1: ("0a", 1), 2: ("0a 1b 2c 3d 4e", 5), 2 ** 60 + 1: ("0a 1b", 2), None: ("0x 1y", 2)}
