"""The text operators against plain versions, exact round trips and held-out labels, on rows made up here."""

import hashlib
import os
import random
import re
import zlib
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelhouse.llm import bpe, decontamination, fingerprints, language, line_dedup, pii, simhash, token_files, toxicity, warc
from reelhouse.llm.columns import BLANKS, UPPER, with_next
from tests.conftest import spark

LONG = "a line that is quite certainly longer than forty characters"
#: Made-up texts: null, empty, blanks, no words, repeats, special tokens, other scripts, and a very long one.
ODD = [None, "", " \t\n", "...", LONG, LONG, f" {LONG.upper()}\t\nown end", f"{LONG}\n{LONG}\nxÉ", f"{LONG}\r", "Ünï 中文 \U0001f600 it's<|endoftext|> x",
       "one two three", "x" * 3000, "word " * 30000, "a\n\n\nb", f"B\n{LONG}"]
DDL = "doc_id long, text string, doc string, score int, row string, fp string"


@pytest.fixture(scope="module")
def docs(spark):
    """The odd texts, with columns named like some that operators make."""
    return spark.createDataFrame([(i * 3, t, "d", i, "r", None) for i, t in enumerate(ODD)], DDL).repartition(3)


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def lowered(text):
    return text.translate(str.maketrans(UPPER, UPPER.lower()))


def test_next_row_wraps_around_and_empty_tables_stay_empty(docs):
    got = {r[0]: r[1] for r in with_next(docs, "doc_id").select("doc_id", "next.doc_id").collect()}
    ids = [3 * i for i in range(len(ODD))]
    assert got == dict(zip(ids, ids[1:] + ids[:1]))
    assert with_next(docs.limit(0), "doc_id").count() == 0


def test_fingerprints_ignore_order_and_follow_added_paragraphs(spark):
    rows = spark.createDataFrame([("one a.\ntwo b", "two b\none a.", "one a.", "two b", "other words")], "a string, b string, c string, d string, e string")
    v = {c: fingerprints.fingerprint(F.col(c)) for c in rows.columns}
    r = rows.select(*[x.alias(c) for c, x in v.items()]).select(
        "*", fingerprints.added(F.col("c"), F.col("d")).alias("sum"), fingerprints.removed(F.col("a"), F.col("d")).alias("rest")).first()
    assert r.a == r.b == r.sum and r.rest == r.c and r.a != r.e


def test_likeness_holds_for_texts_that_repeat_a_line_very_often(spark):
    line = "a line, of three phrases, again\n"
    rows = spark.createDataFrame([(line * 40_000, line * 20_000, "other words, here\n" * 10_000), ("\n" * 10_000, "\n" * 5_000, "x" )], "a string, b string, c string")
    vectors = rows.select(*[fingerprints.fingerprint(F.col(c)).alias(f"of_{c}") for c in rows.columns])
    near = lambda x, y: fingerprints.likeness(F.col(x), F.col(y), fingerprints.lanes(F.col(x)), fingerprints.lanes(F.col(y)))
    for r in vectors.select(near("of_a", "of_b"), near("of_a", "of_c")).collect():
        assert r[0] > 0.99 and r[1] < 0.5


def test_repeated_lines_match_plain_version(docs):
    held = {}
    for i, t in enumerate(ODD):
        for line in (t or "").split("\n"):
            held.setdefault(lowered(line.strip(BLANKS)), set()).add(i * 3)
    drops = lambda line, i: len(k := lowered(line.strip(BLANKS))) >= 40 and len(held[k]) >= 5 and i != max(held[k])
    got = {r.i: r for r in line_dedup.with_bitmaps(docs).select(F.col("row.doc_id").alias("i"), "n_lines", "n_dropped", "kept").collect()}
    for i, t in enumerate(ODD):
        lines = (t or "").split("\n")
        kept = [x for x in lines if not drops(x, i * 3)]
        assert (got[i * 3].n_lines, got[i * 3].n_dropped, got[i * 3].kept) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert sum(r.n_dropped for r in got.values()) > 4
    assert line_dedup.drop_common_lines(docs).columns == docs.columns


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(150)) for _ in range(8)]
    texts = [t for t in ODD] + [b.replace("aaa", "aab", k) for b, k in product(base, range(5))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def plain(text):
        words = [w for w in re.split("[\x20\x09-\x0d]+", lowered(text or "")) if w]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        for i, j in product(range(len(texts)), repeat=2):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(rows).collect()}
    assert got == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}


def test_crowded_anchors_lose_no_link(spark):
    prints = spark.range(40).selectExpr("shiftleft(1L, cast(id as int)) as fp")
    pairs = simhash.near_links(prints, 4, crowd=5)
    from reelhouse.operators.graph import link_components
    assert link_components(pairs, "a", "b").select("component").distinct().count() == 1


def test_byte_level_codec_equals_the_library(docs):
    from tokenizers import Tokenizer

    words = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(words)
    for r in bpe.round_trip(docs, words, with_ids=True).collect():
        ids = library.encode(ODD[r.doc_id // 3] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_token_files_give_back_every_id(docs):
    from tokenizers import Tokenizer

    words = vocabulary("word_bpe_49k.json")
    library, start = Tokenizer.from_str(words), 0
    got = {r.doc_id: r for r in token_files.read_tokens(token_files.write_tokens(docs, words, end=2)).collect()}
    for i, t in enumerate(ODD):
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (got[3 * i].start, got[3 * i].n_tokens, got[3 * i].ids_crc32) == (start, len(ids), crc)
        start += len(ids)


def test_any_range_of_a_shard_decodes():
    ids = np.random.default_rng(1).integers(0, 30, 20000).astype(np.uint32)
    shard = token_files.Shard(token_files.pack(ids, np.array([1]), np.array([len(ids)]), 1000))
    assert len(shard.rules) > 10 and len(shard.left) < len(ids)
    for a, b in ((0, 20000), (5, 5), (1023, 1025), (7777, 15000)):
        assert (shard.ids(a, b) == ids[a:b]).all()


def test_archives_keep_payloads_and_name_copies(spark):
    pages = [(1, "http://a/\r\nx", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "é\r\n\r\n" * 9)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(rows)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert got[5].payload.decode() == pages[4][2] and got[1].payload_bytes == 11
    assert got[1].payload_digest == warc.digest(b"<p>same</p>")


def test_damaged_archives_are_refused():
    import io

    good = warc.record({"WARC-Type": "metadata"}, b"x" * 5000)
    assert [r.block for r in warc.read_records(io.BytesIO(good * 3))] == [b"x" * 5000] * 3
    for bad in (good[:-9], good[:60] + b"!" + good[61:]):
        with pytest.raises(warc.DamagedArchive):
            list(warc.read_records(io.BytesIO(bad)))


def test_languages_of_texts_not_learned_from(spark, docs):
    rng = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ent", "ung"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40))
    known = spark.createDataFrame([(i, text(k), k) for i in range(30) for k in parts], "doc_id long, text string, lang string")
    model = language.fit_languages(known)
    new = spark.createDataFrame([(i, text("aa" if i % 2 else "bb")) for i in range(20)], "doc_id long, text string")
    assert all(r.lang_pred == ("aa" if r.doc_id % 2 else "bb") for r in language.languages(new, model).collect())
    odd = {r.doc_id: r.lang_pred for r in language.languages(docs, model).collect()}
    assert odd[0] == odd[3] == odd[6] == odd[9] == "und" and len(odd) == len(ODD)


def test_languages_of_many_scripts_are_told_apart(spark):
    # Made-up words; "zh" and "ja" use different letters of one script with thousands.
    rng = random.Random(9)
    scripts = {"en": range(97, 123), "ru": range(0x430, 0x450), "el": range(0x3B1, 0x3C2), "he": range(0x5D0, 0x5EB), "ar": range(0x628, 0x63B),
               "zh": range(0x4E00, 0x5200), "ja": range(0x5200, 0x5600)}
    words = {k: ["".join(map(chr, rng.choices(v, k=3))) for _ in range(500)] for k, v in scripts.items()}
    known = spark.createDataFrame([(i, " ".join(rng.choices(words[k], k=60)), k) for i in range(30) for k in scripts], "doc_id long, text string, lang string")
    new = [(i, " ".join(rng.choices(words[k], k=15)), k) for i, k in enumerate([*scripts] * 5)]
    found = language.languages(spark.createDataFrame(new, known.schema), language.fit_languages(known))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {i: k for i, _, k in new}


def test_toxic_words_are_found_in_texts_not_learned_from(spark, docs):
    # Made-up words: "grubl" and its forms mark a text as toxic.
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulmnrst", k=5)) for _ in range(300)]
    text = lambda bad: " ".join([*rng.choices(words, k=60), *(["grubl" + rng.choice("aeiou")] * 2 if bad else []), *rng.choices(words, k=60)])
    known = spark.createDataFrame([(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(300)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(known.drop("toxic"), known.drop("text"))
    new = spark.createDataFrame([(i, text(i % 2 == 0)) for i in range(60)], "doc_id long, text string")
    right = [(r.score >= 0.3) == (r.doc_id % 2 == 0) for r in toxicity.toxicity(new, model).collect()]
    assert sum(right) >= 57
    assert all(0 <= r.score <= 1 for r in toxicity.toxicity(docs, model).collect())
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    nothing = toxicity.fit_toxicity(known.drop("toxic"), known.drop("text").limit(0))
    assert toxicity.toxicity(docs, nothing).count() == len(ODD)


def test_surrogates_keep_kind_form_and_identity(spark):
    # Made-up personal data and credentials.
    text = "Mail jo.doe7@corp.example.com or +1 (784) 555-8120, card 4111 1111 1111 1111, token = \"0123456789abcdef0123\". Frau Anna Berg; 10.20.30.40!"
    rows = spark.createDataFrame([(1, text), (2, "784-555-8120 and Berg. Frau Berg"), (3, None), (4, "nothing here 1234")], "doc_id long, text string")
    got = {r.doc_id: r for r in pii.with_surrogates(rows, b"test key").collect()}
    for value in ("jo.doe7", "555-8120", "4111 1111", "0123456789abcdef0123", "Anna", "10.20.30.40"):
        assert value not in got[1].text
    assert [x.kind for x in got[1].replaced] == ["email", "phone", "card", "secret", "woman", "ip"]
    phone = re.search(r"\+1 \((\d+)\) (\d+-\d+)", got[1].text)
    assert got[2].text.startswith(f"{phone[1]}-{phone[2]} and")
    assert got[3].text is None and got[4].text == "nothing here 1234"


# Made-up personal data and credentials: the text, and what of it must not stay.
PERSONAL = [
    ("Frau Anna Berg rief an. Berg kam, Anna ging.", ["Anna", "Berg"]), ("Hello, my name is John Smith. Smith speaking.", ["John", "Smith"]),
    ("Ask Dr. Jane Doe", ["Jane", "Doe"]), ("the password is hunter22", ["hunter22"]), ("Authorization: Bearer abcdef0123456789abcd", ["abcdef0123456789abcd"]),
    ("Tel. 030 1234567", ["1234567"]), ("from 2001:db8:0:1::17 today", ["2001:db8:0:1::17"]), ("lives at 12 Maple Street", ["12", "Maple"]),
    ("wohnt Hauptstraße 12", ["Haupt", "12"]), ("DE89 3704 0044 0532 0130 00 BIC", ["3704 0044", "0532 0130"]),
]


@pytest.mark.parametrize("text,values", PERSONAL)
def test_personal_data_of_many_kinds_gives_way(spark, text, values):
    found = pii.spans(text)
    new, end = "", 0
    for start, stop, kind in found:
        new, end = new + text[end:start] + pii.surrogate(text[start:stop], kind, b"test key"), stop
    new += text[end:]
    assert not [v for v in values if v in new], new
    assert [(k, len(new[a:b].split())) for a, b, k in pii.spans(new)] == [(k, len(text[a:b].split())) for a, b, k in found]


def test_later_mentions_get_the_same_surrogate_and_other_text_stays():
    text = "Frau Anna Berg rief an. Berg kam, Anna ging."
    new = [pii.surrogate(text[a:b], kind, b"test key") for a, b, kind in pii.spans(text)]
    assert new[0].split() == [new[2], new[1]]
    for clean in ("order 1234567890123", "at 12:30:45", "std::vector a::b", "the secret is patience", "form AB12 CDEF GHIJ KLMN", "a street of 12 houses"):
        assert pii.spans(clean) == []


@pytest.mark.parametrize("before", ["", "2025 ", "12345 "])
@pytest.mark.parametrize("card", ["4111111111111111", "4111 1111 1111 1111", "41111111111111111", "411111111111111111", "4111111111111111111"])
def test_cards_of_any_length_are_found_after_other_numbers(before, card):
    # Made-up card numbers.
    text = f"paid {before}{card}, thanks"
    assert pii.spans(text) == [(text.index(card), text.index(card) + len(card), "card")]
    assert pii.spans(f"{card}a or x{card}") == []


@pytest.mark.parametrize("size", [2, 3, 10, 1000])
def test_permutation_moves_everything_once(size):
    moved = [pii.permuted(i, size, b"k") for i in range(size)]
    assert sorted(moved) == list(range(size)) and all(i != m for i, m in enumerate(moved))


def test_copied_and_paraphrased_items_are_found(spark, docs):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=6)) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, prose(40) + ". " + prose(6) + ".") for i in range(20)]
    changed = " ".join(w if k % 5 else "other" for k, w in enumerate(items[3][1].split()))
    texts = [prose(300) + " " + items[2][1] + " " + prose(300), prose(50) + " " + changed + " " + prose(50), prose(500), None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.leaks(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 2), (1, 3)}
    assert decontamination.leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_short_items_are_found_wherever_they_stand(spark):
    # Made-up words, the frequent ones in most texts.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=6)) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choices(words, [1 / (i + 5) for i in range(2000)], k=n))
    items = [(i, prose(4 + i % 7)) for i in range(70)]
    texts = [f"{prose(50 + i)} {t} {prose(60)}" for i, t in items] + [t for _, t in items] + [prose(150) for _ in range(100)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(rows, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {(i + part, i) for i, _ in items for part in (0, 70)} <= found
    assert len({d for d, _ in found if d >= 140}) <= 5


def test_word_splits_match_the_library():
    """Made-up strings of apostrophes, digits and letters, split as the vocabulary's own pattern does."""
    encoder = token_files.WordEncoder(vocabulary("word_bpe_49k.json"))
    parts = ["'", "s", "re", "ll", "X", " ", "\n", "1", "²", "é", "ª", ".", "''", "<|endoftext|>", "漢"]
    texts = ["", "'", "'s", "it's", *map("".join, product(parts, repeat=3))]
    ids, counts = encoder.encode(texts)
    found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [e.ids for e in encoder.whole.encode_batch(texts, add_special_tokens=False)]
