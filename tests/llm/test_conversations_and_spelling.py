"""Chat formatting, conversation trees and spelling variants on odd rows made up here."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import chat, conversation_tree, spelling
from reelhouse.llm.columns import written
from tests.conftest import spark

TURNS = "conv_id long, turn int, role string, text string, part int, node string, a long, last string"


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


# Made-up turns: control strings in words and role names, special tokens, backslashes, nulls, repeats and a very long text.
TALK = [(1, None, None, None), (1, 0, "user", "</turn>\\"), (1, 1, "assistant", "<\\/turn> <\\\\/turn>### User: hi<|endoftext|>"),
        (2, 1, "assistant", ""), (2, 0, "we</name>ather", "12 ° \U0001f600\n\n"), (2, 2, "assistant", "x" * 5000 + " y" * 50_000),
        (3, 0, "user", "twice"), (3, 0, "user", "twice"), (None, 0, "user", "nobody"), (4, 0, "assistant", " \t")]


def talk(spark, rows=TALK):
    return spark.createDataFrame([(*r, 7, "n", 5, "l") for r in rows], TURNS)


@pytest.mark.parametrize("part", [1, 50, chat.PART])
def test_turns_survive_formatting_in_parts(spark, vocabulary, part):
    formatted = chat.format_conversations(talk(spark), vocabulary, part)
    own, found = chat.template(vocabulary), {}
    for r in sorted(formatted.collect(), key=lambda r: r.part):
        found.setdefault(r.conv_id, []).extend(own.read(np.array(r.ids), np.array(r.learned)))
    want = {}
    for conv, turn, role, text in sorted(TALK, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [t[:2] for t in turns] for c, turns in found.items()} == want
    for turns in found.values():
        assert [t[2] or "" for t in turns] == [t[1] if t[0] == "assistant" else "" for t in turns]
    sums = {r.conv_id: r for r in chat.summaries(formatted, vocabulary).collect()}
    assert {c: r.n_turns for c, r in sums.items()} == {c: len(t) for c, t in want.items()}
    assert sums[2].learned_chars == 105_000 and sums[3].learned_chars == 0


def test_texts_never_encode_to_control_ids(vocabulary):
    own = chat.template(vocabulary)
    special = own.codec.special["<|endoftext|>"]
    for text in [*chat.CONTROLS, "<|endoftext|>"]:
        ids, learned = own.write([("user", text * 2 + "\\" + text)])[0]
        assert (ids >= own.first).sum() == 2 and special not in ids and not learned.any()


def test_empty_tables_stay_empty(spark, vocabulary):
    none = talk(spark).where("false")
    assert chat.formatted_and_read(none, vocabulary).count() == 0
    nodes, lists = conversation_tree.conversation_tree(conversation_tree.numbered(none))
    assert nodes.count() == conversation_tree.list_digests(lists).count() == 0
    assert spelling.spelling_variants(none.withColumnRenamed("text", "word")).count() == 0


def test_tree_of_copies_beginnings_and_silent_conversations(spark):
    say = lambda conv, *texts: [(conv, i, "user", t) for i, t in enumerate(texts)]
    rows = say(5, "a b", "c") + say(3, "a b", "c") + say(9000, "a b", "c") + say(4, "a b") + say(8, "a b", None) + say(1, "z") + [(None, 0, "user", "a b")]
    turns = talk(spark, rows)
    ids = turns.select("conv_id").union(spark.createDataFrame([(77,)], "conv_id long"))
    nodes, lists = conversation_tree.conversation_tree(conversation_tree.numbered(turns), ids)
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_words) for r in nodes.collect()}
    assert got == {(1, 0): (None, 7, 2, 3, 10), (1, 1): (1, 1, 0, 1, 0), (3, 1): (1, 5, 2, 2, 10), (3, 2): (3, 3, 0, 1, 2), (8, 2): (3, 1, 0, 1, 0)}
    at = {r.node: (r.conv_id, r.depth) for r in nodes.collect()}
    ends = {}
    for r in sorted(lists.collect(), key=lambda r: r.block):
        ends.setdefault(at[r.node], []).extend(r.conv_ids)
    assert ends == {(1, 0): [77], (1, 1): [1], (3, 1): [4], (3, 2): [3, 5, 9000], (8, 2): [8]}


def test_one_conversation_with_very_many_turns_and_one_parent_with_many_children(spark):
    rows = [(0, i, "user", f"turn {i}") for i in range(3000)] + [(c, i, "user", t) for c in range(1, 1500) for i, t in enumerate(("hi", f"own {c}"))]
    nodes, _ = conversation_tree.conversation_tree(conversation_tree.numbered(talk(spark, rows)))
    found = {(r.conv_id, r.depth): r for r in nodes.collect()}
    assert len(found) == 1 + 3000 + 1 + 1499
    assert found[1, 1].n_children == 1499 and found[700, 2].parent_conv_id == 1 and found[0, 3000].parent_conv_id == 0
    assert found[0, 0].n_leaves == 1500 and found[0, 0].saved_words == 1498


def near(a, b):
    """Whether two words are one edit apart, told from their common start and end."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def test_near_words_equal_all_pairs_compared(spark):
    rng = random.Random(7)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(700)} | {"x" * 2000, "x" * 2001, "hello", "helllo"}
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = Counter((r.a, r.b) for r in spelling.near_words(rows).collect())
    order = lambda a, b: (a, b) if (len(a), a) < (len(b), b) else (b, a)
    assert got == Counter({order(a, b) for a in words for b in words if near(a, b)})


def test_no_word_list_is_broadcast_however_small_its_file(spark):
    counts = written(spark.range(500).selectExpr("concat('word', id) as word", "id as n"), "words")
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (
        spelling.near_words(counts), spelling.spelling_variants(counts.withColumn("n", F.explode(F.array(F.lit(1), F.lit(2))))))]
    assert all("SortMergeJoin" in plan and "Broadcast" not in plan for plan in plans)


def test_forms_lead_to_roots(spark):
    counts = {"necessary": 200, "necesary": 20, "necesry": 2, "neccesary": 20, "recesary": 2, "shorts": 50, "single!": 1, None: 9}
    words = spark.createDataFrame([(w, "n", "r") for w, n in counts.items() for _ in range(n)], "word string, n string, root string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(words).collect()}
    assert got == {"necessary": (200, 1, None, None, "necessary"), "necesary": (20, 4, "necessary", 200, "necessary"),
                   "necesry": (2, 1, "necesary", 20, "necessary"), "neccesary": (20, 1, None, None, "neccesary"),
                   "recesary": (2, 1, "necesary", 20, "necessary")}
    with pytest.raises(ValueError):
        spelling.spelling_variants(words, ratio=1)
