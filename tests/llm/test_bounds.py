"""Nothing is lost beyond former limits: large vocabularies, late passages, lines that stand everywhere."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import language, line_dedup, token_files, toxicity
from tests.conftest import spark


@pytest.mark.parametrize("symbols", [300, 65_536, 65_537, 100_000])
def test_ids_of_any_vocabulary_come_back(symbols):
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, symbols, 3000), np.tile(rng.integers(symbols - 90, symbols, 40), 200)]).astype(np.uint32)
    shard = token_files.Shard(token_files.pack(ids, np.array([7]), np.array([len(ids)]), symbols))
    assert (shard.ids(0, len(ids)) == ids).all() and (shard.ids(5000, 5100) == ids[5000:5100]).all()
    assert symbols == 65_536 or len(shard.rules) > 0 and len(shard.left) < len(ids)


def test_a_toxic_passage_late_in_a_long_text_is_learned(spark):
    # Made-up words; the toxic ones stand only after some 20,000 harmless characters.
    rng = random.Random(2)
    plain, bad = [f"{a}{b}" for a in ("mor", "tel", "vin", "sap") for b in ("ando", "ilis", "erta", "umo")], ["grokk", "snarv", "blehg"]
    prose = lambda n: " ".join(rng.choice(plain) for _ in range(n))
    texts = [(i, prose(3000) + " " + " ".join(rng.choice(bad) for _ in range(12)) + " " + prose(500) if i % 2 else prose(3500), i % 2) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, y) for i, _, y in texts], "doc_id long, toxic int"))
    score = model.scorer()([prose(50) + " grokk snarv grokk blehg " + prose(50), prose(120), "", "..."])
    assert score[0] > 0.5 > 0.3 > score[1] and score[2] == score[3] == pytest.approx(0.5)


def test_phrases_of_a_long_text_are_those_of_one_walk():
    rng = random.Random(4)
    text = " ".join(rng.choice(["alma", "bero", "citu", "dox"]) for _ in range(900))
    model = language.LanguageModel.fit({"x": text[:700], "y": "other letters"})
    own = model.numbers()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    pieces = model.phrases(own, np.array([len(own)]))[0]
    whole = 1 + sum(_walk(model, own, k) for k in [0])
    assert abs(pieces[0] - whole) <= -(-len(own) // language.PIECE)


def _walk(model, letters, k):
    state, ends = int(model.roots[k]), 0
    for c in letters.tolist():
        cell = int(model.table[state * language.width(len(model.alphabet)) + c])
        state, ends = cell >> 1, ends + (cell & 1)
    return ends


def test_a_line_in_every_document_is_split_over_sorted_ranges(spark):
    rng, everywhere = random.Random(6), "a made-up line that stands in every single document"
    lines = [everywhere, *[f"another shared line of more than forty characters, number {i}" for i in range(30)]]
    texts = {i: "\n".join([everywhere, *rng.sample(lines, rng.randrange(4)), f"own {i}"]) for i in range(3000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    holders = {}
    for i, t in texts.items():
        for line in t.split("\n"):
            if len(line) >= 40:
                holders.setdefault(line, set()).add(i)
    want = {i: "\n".join(x for x in t.split("\n") if len(holders.get(x, ())) < 5 or max(holders[x]) == i) for i, t in texts.items()}
    assert {r.doc_id: r.text for r in line_dedup.drop_common_lines(docs).collect()} == want
    plan = line_dedup.drop_bitmaps(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(range" in plan and "doc#" in plan.split("windowspecdefinition(range")[1]
