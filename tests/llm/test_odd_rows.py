"""Rows without ids and columns with clashing names, in the operators that filter a corpus."""

from pallium.llm import decontamination, jaccard_join, mixing, secret_scan
from pallium.llm.line_dedup import LineIndex

TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen"


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, TEXT, "a", 1, 2, 3), (2, TEXT, "a", 1, 2, 3), (3, "other words", "a", 1, 2, 3)],
                                 "doc_id long, text string, source string, __id int, __take int, __words int")
    items = spark.createDataFrame([("q", TEXT)], "item_id string, text string")
    assert sorted(r.doc_id for r in jaccard_join.first_of_each_group(docs).collect()) == [1, 3]
    assert [r.doc_id for r in decontamination.without_contaminated(docs, items).collect()] == [3]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 3


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, TEXT), (2, "other words")], "doc_id long, text string")
    items = spark.createDataFrame([("q", TEXT)], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r.contaminated) for r in decontamination.contamination(docs, items).collect()}
    assert found == {None: (13, True), 2: (0, False)}
    assert [r.doc_id for r in decontamination.without_contaminated(docs, items).collect()] == [2]
    shared = spark.createDataFrame([(i or None, f"shared\nown {i}") for i in range(12)], "doc_id long, text string")
    cleaned = LineIndex.empty(spark, min_docs=10, shards=2, spread=2).add(shared).clean(shared)
    assert {r.n_dropped for r in cleaned.collect()} == {1}


def test_line_filters_grow_with_their_lines(spark):
    def load(first, lines):
        text = "\n".join(f"line {i}" for i in range(first, first + lines))
        return spark.createDataFrame([(first * 10 + i, text) for i in range(2)], "doc_id long, text string")

    small = LineIndex.empty(spark, min_docs=2, shards=2, spread=2).add(load(0, 300))
    more = load(1000, 3000)
    grown = small.add(more)
    assert sum(len(r.stash) for r in grown.filters.collect()) < 8 * 10
    assert {(r.n_lines, r.n_dropped) for r in grown.clean(more).collect()} == {(3000, 3000)}
    left = grown.remove(more.limit(1))
    assert {r.n_dropped for r in left.clean(more).collect()} == {0} and {r.n_dropped for r in left.clean(load(0, 300)).collect()} == {300}


def test_secrets_are_labelled_in_any_case_and_may_all_be_alike(spark):
    # Made-up credentials.
    found = spark.createDataFrame([(1, 0, "9233A8EC00", 'SET TOKEN = "', [1.0]), (2, 0, "9233a8ec00", 'set token = "', [2.0]),
                                   (3, 0, "9233A8EC00", "SEE ", [3.0])],
                                  "doc_id long, start long, value string, before string, features array<double>")
    marked = secret_scan.labelled(found)
    assert [r.label for r in marked.collect()] == [1, 1, 0]
    for some, secret in ((marked.where("label = 0"), False), (marked.where("label = 1"), True), (marked.limit(0), False)):
        assert {r.secret for r in secret_scan.judged(found, secret_scan.train(some)).collect()} == {secret}
