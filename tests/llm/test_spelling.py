"""Spelling variants against a direct comparison of all words."""

import random

import pytest

from riskloom.llm import spelling

LETTERS = "abéxyz"


def one_edit_away(word):
    """Every word over LETTERS that one inserted, deleted or replaced letter makes of ``word``."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return ({a + c + b for a, b in cuts for c in LETTERS} | {a + b[1:] for a, b in cuts if b}
            | {a + c + b[1:] for a, b in cuts if b for c in LETTERS}) - {word}


@pytest.mark.parametrize("bucket", [8192, 40])
def test_variants_equal_a_direct_comparison(spark, monkeypatch, bucket):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket)
    draw = random.Random(1)
    counts = {"".join(draw.choices("abé", k=draw.randrange(1, 9))): 10 ** draw.randrange(6) for _ in range(600)}
    counts |= {"abababab" + "".join(draw.choices("xyz", k=4)): draw.randrange(1, 99) for _ in range(200)}  # half in common
    counts |= {"b" * 3000: 5, "b" * 2999: 50}
    frame = spark.createDataFrame([*counts.items(), (None, 3), ("", 4)], "word string, n long")
    found = {r.word: r for r in spelling.spelling_variants(frame.selectExpr("*", "'x' half")).collect()}
    assert set(found) == set(counts)
    near = {w: one_edit_away(w) & set(counts) for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    for word, row in found.items():
        root = word
        while form[root]:
            root = form[root]
        assert (row.form, row.root, row.n_near, row.n) == (form[word], root, len(near[word]), counts[word])
        assert row.form_n == counts.get(form[word])
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    frame = spark.createDataFrame([("Straßen-Übung STRASSEN1strassen",), ("strassen",), (None,), ("",)], "text string")
    runs = frame.select(spelling.letter_runs(frame["text"]).alias("runs")).collect()
    assert [r.runs for r in runs] == [["straßen", "Übung", "strassen", "strassen"], ["strassen"], [], []]
    words = frame.selectExpr("explode(array(lower(text), text)) as word")
    assert spelling.count_words(words).collect() == [("strassen", 2)]
