"""Operators for training data, on small tables against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import bpe, language, lines, maxent, mixing, simhash, toolchat, topk, toxicity, vectordedup

DOC = "doc_id long, text string, lang string, source string, n_chars int, place string"


def docs(spark, texts, source=lambda k: "a"):
    """Documents with an extra column of a name that the operators use themselves."""
    return spark.createDataFrame([(k, t, "en", source(k), len(t or ""), "x") for k, t in enumerate(texts)], DOC)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.default_vocabulary())


def test_encoding_equals_the_tokenizers_library(spark, vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(bpe.default_vocabulary())
    draw = random.Random(1)
    parts = ["a", "th", "in", " ", "\n", "'s", "\x1c", "É", "Σ", "İ", "漢", "́", "😀", "<|endoftext|>", "12", "!!", "ﬁ"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(500)]
    texts += ["", "a" * 5000, "mississippi " * 3000, "abab" * 9, "same", "same"]
    rows = {r.doc_id: r for r in bpe.encode_documents(docs(spark, [*texts, None]), bpe.default_vocabulary()).collect()}
    for k, text in enumerate(texts):
        ids = reference.encode(text, add_special_tokens=False).ids
        assert rows[k].token_ids == ids
        assert rows[k].decoded == reference.decode(ids, skip_special_tokens=False)
    assert rows[len(texts)].token_ids == [] and rows[len(texts)].decoded == ""
    again = bpe.encode_documents(docs(spark, texts[:5]), bpe.default_vocabulary())
    assert again.select(bpe.decode("token_ids", vocabulary) == F.col("decoded")).distinct().collect()[0][0]
    assert bpe.encode_documents(docs(spark, texts).limit(0), bpe.default_vocabulary()).count() == 0


def test_repeated_and_edited_lines_go(spark):
    line = "one two three four five six seven eight nine ten eleven"
    texts = [f"{line}\n\nOnly here", f"x\n{line.upper()}", line.replace("five", "5"), line.replace("six ", ""),
             line + " twelve", "one three two four five six seven eight nine ten eleven", "x", "y", None, "", "short line a\nshort line b"]
    found = {r.doc_id: r for r in lines.drop_repeated_lines(docs(spark, texts)).collect()}
    want = [texts[0], "x", "", "", "", texts[5], "", "y", None, "", texts[10]]
    assert [found[k].text for k in range(len(texts))] == want
    assert found[1].n_chars == 1 and found[1].place == "x"
    assert lines.drop_repeated_lines(docs(spark, texts).limit(0)).count() == 0


def test_fingerprints_link_within_three_bits(spark):
    draw = random.Random(2)
    base = [draw.choice("abcdefghij") * draw.randrange(1, 5) for _ in range(400)]
    texts = []
    for _ in range(60):
        words = base[:]
        words[draw.randrange(400)] = "new"
        texts.append(" ".join(words))
    texts += ["", None, "A b", "a  b", *(" ".join(draw.choices(base, k=30)) for _ in range(20))]
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = [rows[k].fingerprint for k in range(len(texts))]
    near = [[((a ^ b) & (2**64 - 1)).bit_count() <= 3 for b in prints] for a in prints]
    group = list(range(len(texts)))
    while (new := [min(g for g, n in zip(group, row) if n) for row in near]) != group:
        group = new
    assert [rows[k].component_id for k in range(len(texts))] == group
    assert prints[60] == prints[61] == 0 and prints[62] == prints[63]
    kept = simhash.first_documents(docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs(spark, []).columns


def test_sources_come_near_their_targets(spark):
    draw = random.Random(3)
    texts = [None if k % 50 == 0 else "w " * draw.randrange(30) for k in range(3000)]
    source = lambda k: [None, "b", "c", "hot", "hot", "hot"][k % 6]
    mix = mixing.mix_sources(docs(spark, texts, source)).collect()
    by_source = {}
    for row in mix:
        by_source.setdefault(source(row.doc_id), []).append(row)
        assert 0 <= row.copies <= 2
    total = sum(r.size for r in mix)
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(1.5 * total)
    for rows in by_source.values():
        assert rows[0].source_size == sum(r.size for r in rows)
        assert abs(sum(r.size * r.copies for r in rows) - rows[0].target) <= 15
    assert sorted(mix) == sorted(mixing.mix_sources(docs(spark, texts, source)).collect())
    assert mixing.mix_sources(docs(spark, texts).limit(0)).count() == 0


def test_language_of_held_out_texts(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = language.held_out(table)
    model = language.fit(table.filter(~held))
    right = table.filter(held).select((language.identify(F.col("text"), model)["lang_pred"] == F.col("lang")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97
    odd = docs(spark, [None, "", "12 !?", "the and of that"]).select(language.identify(F.col("text"), model).alias("x")).select("x.*")
    assert [r.lang_pred for r in odd.collect()] == ["und", "und", "und", "en"]
    assert language.fit(table.limit(0)).languages == []


def test_repeated_texts_can_be_learned_from(spark):
    rows = [("the house and the garden", "en", 0)] * 3000 + [("das haus und der garten", "de", 1)] * 3000
    table = spark.createDataFrame(rows, "text string, lang string, toxic int")
    model = language.fit(table)
    found = table.distinct().select(language.identify(F.col("text"), model)["lang_pred"] == F.col("lang")).collect()
    assert all(r[0] for r in found)
    scores = dict(table.distinct().select("toxic", toxicity.toxicity(F.col("text"), toxicity.fit(table))).collect())
    assert scores[0] < 0.3 < scores[1]


def test_toxic_texts_are_told_apart(spark):
    draw = random.Random(4)  # invented words; "vile" marks the texts labelled toxic
    words = ["".join(draw.choices("aeioulmnrst", k=5)) for _ in range(300)]
    def text(toxic):
        own = draw.choices(words, k=draw.randrange(5, 300))
        return " ".join(own if not toxic else [*own, "vile", *draw.choices(words, k=40)])
    rows = [(text(k % 4 == 0), int(k % 4 == 0)) for k in range(600)]
    network = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    tests = [(text(k % 2), k % 2) for k in range(100)] + [(None, 0), ("", 0), ("word " * 50_000, 0)]
    found = spark.createDataFrame(tests, "text string, toxic int").select(toxicity.toxicity(F.col("text"), network).alias("score"), "toxic").collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([(r.score >= 0.3) == r.toxic for r in found]) > 0.95


def test_language_model_counts_and_beats_frequencies(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["red fox", "blue sea"]) for _ in range(40)) for _ in range(200)] + [None, "", "Unseen words"]
    table = docs(spark, texts)
    rows = {r.doc_id: r for r in maxent.score_documents(table, F.col("doc_id") < 150).collect()}
    tokens, kinds = 150 * 81, 5
    assert rows[0].train_tokens == tokens and rows[0].n_tokens == rows[0].n_known == 81
    assert rows[200].n_tokens == rows[201].n_tokens == 1 and (rows[202].n_tokens, rows[202].n_known) == (3, 1)
    ends = np.log10(151 / (tokens + kinds + 1))
    assert rows[201].base_score == pytest.approx(ends)
    assert rows[202].base_score == pytest.approx(ends - 2 * np.log10(tokens + kinds + 1))
    assert sum(rows[k].score - rows[k].base_score for k in range(150, 200)) > 0


def test_words_of_one_letter_are_counted_once(spark):
    texts = ["a", "b a", "b\na", "b\ta a"]
    counts = maxent.count_words(docs(spark, texts).select("text").repartition(4)).collect()
    assert sorted(r["count"] for r in counts) == [3, 4, 5]
    rows = maxent.score_documents(docs(spark, texts), F.lit(True)).collect()
    base = {r.doc_id: r.base_score for r in rows}
    assert base[0] == pytest.approx(np.log10(6 / 16) + np.log10(5 / 16))


def test_words_before_favour_a_word_within_its_class(spark):
    texts = ["red fox", "blue box"] * 2000 + ["red fox", "red box"]
    rows = {r.doc_id: r for r in maxent.score_documents(docs(spark, texts), F.col("doc_id") < 4000).collect()}
    assert rows[4000].base_score == pytest.approx(rows[4001].base_score)
    assert rows[4000].score - rows[4001].score > 0.5


def test_garbage_scores_below_prose(spark):
    draw = random.Random(9)
    words = ["".join(draw.choices("aeioulmnrst", k=5)) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=50)) for _ in range(300)]
    texts += [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(50)) for _ in range(20)]
    rows = maxent.score_documents(docs(spark, texts), F.col("doc_id") < 250).collect()
    prose, garbage = ([r.score for r in rows if low <= r.doc_id < high] for low, high in ((250, 300), (300, 320)))
    assert max(garbage) < min(prose)


def test_chances_of_all_spellings_sum_to_one():
    text = b"ab b aab\nB"
    tokens = maxent.Tokens(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    logs = maxent.letter_logs(tokens.letters() / tokens.letters().sum())
    assert tokens.letters()[[0x61, 0x62, 0x20, 0x42]].tolist() == [3, 4, 4, 0]
    chance = 10 ** logs[logs < 0]
    assert chance.sum() == pytest.approx(1)  # so do all words, each letter by letter to its end
    assert tokens.spelled(np.arange(5), logs) == pytest.approx([logs[[0x61, 0x62, 0x20]].sum(), logs[[0x62, 0x20]].sum(),
                                                                logs[[0x61, 0x61, 0x62, 0x20]].sum(), logs[[0x62, 0x20]].sum(), 0])


def test_last_two_letters_make_the_class():
    text = b"on an at"
    kinds = maxent.Tokens(np.frombuffer(text, np.uint8), np.array([0, len(text)])).kind
    assert len(set(kinds.tolist())) == 4


def test_chances_of_all_cells_sum_to_one():
    draw = np.random.default_rng(8)
    text = b"some words before"
    tokens = maxent.Tokens(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    cells = maxent.CLASSES ** 2
    tokens.features = [np.repeat(f[2:3], cells) for f in tokens.features]
    tokens.cell = np.arange(cells)
    weights = draw.normal(size=6 * maxent.BINS * maxent.CLASSES).astype(np.float32)
    chance = np.exp(maxent.log_chance(weights, maxent.shares(draw.integers(0, 9, cells)), tokens))
    assert chance.sum() == pytest.approx(1, abs=1e-4)


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(6)
    table = draw.integers(-9, 9, (700, 8))
    table[100:130] = table[100]
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(table)] + [(900, None)], "vec_id long, vector array<bigint>")
    found = topk.top_inner_products(frame, F.col("vec_id") % 20 == 0, 5).collect()
    want = set()
    for q in range(0, 700, 20):
        scores = table @ table[q]
        order = [k for k in np.lexsort([np.arange(700), -scores]) if k != q][:5]
        want |= {(q, rank + 1, int(k), int(scores[k])) for rank, k in enumerate(order)}
    assert {tuple(r) for r in found} == want


def test_longer_keys_find_as_many_pairs():
    agree = 1 - np.arccos(0.95) / np.pi
    for bits in range(4, 33):
        assert 1 - (1 - agree ** bits) ** vectordedup.table_count(bits, 0.95) > 0.98


def test_near_vectors_link(spark):
    draw = np.random.default_rng(7)
    table = draw.normal(size=(600, 16))
    table[200:300] = table[0] + draw.normal(scale=0.03, size=(100, 16))
    table[300:320] = table[1]
    rows = [(k, v.tolist()) for k, v in enumerate(table)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    found = {r.vec_id: r for r in vectordedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = table / np.linalg.norm(table, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    counted = np.array([found[k].n_links for k in range(600)])
    assert (counted <= links).all() and counted.sum() >= 0.9 * links.sum()
    assert found[250].component_id == 0 and found[310].component_id == 1 and not found[310].kept
    assert all(found[k].n_links == 0 and found[k].kept for k in (900, 901, 902, 903))


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schema = json.dumps({"type": "object", "properties": {"n": {"type": "integer"}}, "required": ["n"]})
    messages = [  # made up for the test
        (1, 0, "user", "hi", None, None, None), (1, 1, "tool", "5", "a", None, None),
        (1, 2, "assistant", None, "a", "f", '{"n": 1}'), (1, 3, "assistant", None, "b", "f", '{"n": {"$result": "c"}}'),
        (1, 4, "assistant", None, "c", "f", '{ "n" : 2, "a": 1}'), (1, 5, "tool", "6", "c", None, None), (1, 6, "tool", "7", "b", None, None),
        (2, 0, "assistant", None, "a", "f", '{"n": "x"}'), (2, 1, "tool", "8", "z", None, None), (2, 2, None, None, None, None, None),
        (3, 0, "assistant", None, "p", "f", '{"n": {"$result": "p"}}')]
    frame = spark.createDataFrame(messages, "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string")
    tools = spark.createDataFrame([("f", schema)], "name string, schema string")
    found = toolchat.format_tool_chats(frame, tools).orderBy("conv_id", "at_turn", "at_step", "turn").collect()
    assert [r.turn for r in found if r.conv_id == 1] == [0, 2, 1, 4, 5, 3, 6]
    assert '{"arguments":{"a":1,"n":2},"call_id":"c","role":"assistant","tool":"f"}' in {r.line for r in found}
    assert [r.problem for r in found if r.conv_id == 1] == [None] * 7
    assert [r.problem for r in found if r.conv_id > 1] == ["arguments.n: not of type integer", "no call", None, "needs a result that never comes"]
    assert toolchat.format_tool_chats(frame.limit(0), tools).count() == 0
