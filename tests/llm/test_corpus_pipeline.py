"""The whole pipeline over a small corpus with one planted case for each stage."""

import os
import random

import corpus_pipeline
from tests.conftest import scratch, spark

LINE = "this made-up line stands in many documents and is long enough"


def test_each_stage_takes_out_what_it_should_and_no_more(spark, scratch):
    # Made-up words; "grubl" and its forms mark a text as toxic.
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = {i: prose(150) for i in range(300)}
    toxic = {i for i in texts if i % 3 == 0}
    for i in toxic:
        texts[i] += " " + " ".join("grubl" + e for e in "aeiou")
    item = prose(40)
    texts |= {1000 + i: f"{prose(80)}\n{LINE}\n{prose(80)}" for i in range(6)}
    texts |= {2000: prose(300), 2003: prose(100) + " " + item + " " + prose(100), 2004: "", 2005: None}
    texts |= {2001: texts[2000], 2002: texts[2000] + " end"}
    rows = [(i, t, "xx", "made up", None if t is None else len(t)) for i, t in texts.items()]
    rows.append((None, prose(90), None, None, None))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, scratch).collect()}
    kept = set(found)
    assert len(toxic & kept) <= 2
    clean = set(range(300)) - toxic | {1000 + i for i in range(6)} | {2000, 2004, None}
    assert len(clean - kept) <= 4 and {2004, None} <= kept
    assert not kept & {2001, 2002, 2003, 2005}
    assert found[2004] == 0


def test_documents_with_missing_or_repeated_ids_pass_no_stage_untouched(spark, scratch):
    # Made-up words.
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item, copied, alone = prose(40), prose(300), prose(90)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    corpus = lambda rows: spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    rows = lambda stage, docs: sorted((r.doc_id or 0, r.text) for r in stage(spark, corpus(docs), scratch).collect())

    lines = [(i, f"{prose(9)}\n{LINE}") for i in (None, None, None, 7, 7, 8)]
    assert sum(LINE in t for _, t in rows(corpus_pipeline.drop_repeated_lines, lines)) == 1
    copies = [(None, copied), (None, copied), (5, copied), (5, copied), (5, alone), (9, copied)]
    assert rows(corpus_pipeline.drop_near_copies, copies) == sorted([(5, copied), (5, alone)])
    leaks = [(None, f"{alone} {item}"), (None, alone), (3, f"{item} {alone}"), (3, copied)]
    assert rows(corpus_pipeline.drop_benchmark_leaks, leaks) == sorted([(0, alone), (3, copied)])


def test_an_empty_corpus_stays_empty(spark, scratch):
    tables = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
              "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, columns in tables.items():
        spark.createDataFrame([], columns).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
