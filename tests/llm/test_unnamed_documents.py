"""Documents without a doc_id in the steps that choose documents."""

from riskloom.llm import mixing, simhash

SCHEMA = "doc_id long, text string, source string, extra int"


def test_unnamed_documents_stay_beside_one_of_each_group(spark):
    rows = [(1, "a b c d", "s", 1), (2, "a b c d", "s", 2), (None, "a b c d", "s", 3), (None, None, "s", 4)]
    kept = simhash.first_documents(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.extra for r in kept.collect()) == [1, 3, 4] and kept.columns == ["doc_id", "text", "source", "extra"]


def test_unnamed_documents_take_part_in_the_mix(spark):
    rows = [(None if n % 2 else n, f"word {n} of ten", "ab"[n % 3 == 0], n) for n in range(400)]
    taken = [r.extra for r in mixing.mixed_documents(spark.createDataFrame([*rows, (None, None, None, 400)], SCHEMA)).collect()]
    # One and a half times all words, from named and unnamed rows alike.
    assert abs(len(taken) - 600) <= 2
    assert {n % 2 for n in taken} == {0, 1} and max(map(taken.count, set(taken))) == 2
    assert abs(sum(n % 2 for n in taken) - 300) < 50
