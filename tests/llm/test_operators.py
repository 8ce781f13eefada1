"""Each corpus operator against a plain version, an exact round trip or held-out accuracy, on rows made up here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pallium.llm import (decontamination, jaccard_join, language_id, lm_scoring, mixing, secret_scan,
                         token_records, toxicity, vector_search)
from pallium.llm.line_dedup import LineIndex
from pallium.llm.overlap_search import SetBlock

DOC = "doc_id long, text string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def test_lines_can_enter_and_leave(spark):
    rows = [(i, f"own {i}\n  Shared LINE\t\nrare {i // 2}") for i in range(12)] + [(20, None), (21, ""), (22, "\n\n")]
    docs = spark.createDataFrame(rows, DOC)
    index = LineIndex.empty(spark, min_docs=10, shards=4, spread=3).add(docs)
    got = {r.id: (r.n_lines, r.n_dropped, r.kept) for r in index.clean(docs).collect()}
    assert got[3] == (3, 1, "own 3\nrare 1") and got[20] == (1, 0, "") and got[22] == (3, 0, "\n\n")
    fewer = index.remove(docs.where("doc_id < 3"))
    assert {r.n_dropped for r in fewer.clean(docs).collect()} == {0}
    again = fewer.add(docs.where("doc_id < 3"))
    assert {r.id: (r.n_lines, r.n_dropped, r.kept) for r in again.clean(docs).collect()} == got
    empty = spark.createDataFrame([], DOC)
    assert LineIndex.empty(spark).add(empty).clean(empty).count() == 0


def test_mixture_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, rng.randrange(60)), rng.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(300)]
    docs = spark.createDataFrame(rows, DOC + ", source string, size string")
    got = mixing.mixture(docs).collect()
    size = {i: len(WORD.findall(t)) for i, t, _, _ in rows}
    assert len(got) == 300 and all(r["size"] == size[r.doc_id] and r.taken <= 2 * r["size"] for r in got)
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 1 for r in got)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(size.values()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_mixture_keeps_rows_without_an_id(spark):
    docs = spark.createDataFrame([(i or None, f"text {i}", "a") for i in range(9)], DOC + ", source string")
    assert {r.text for r in mixing.mixed_documents(docs).collect()} >= {f"text {i}" for i in range(9)}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randrange(5, 80)) + (" you vile grub" if i % 4 == 0 else ""), i % 4 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], DOC)
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows if i < 400], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.scored(docs, model).collect()}
    assert np.mean([(got[i] >= 0.5) == x for i, _, x in rows if i >= 400]) > 0.97
    assert 0 <= got[900] == got[901] < 0.5
    odd = docs.withColumn("a.b", F.lit(1)).withColumn("score", F.lit("old"))
    assert toxicity.without_toxic(odd, model).columns == odd.columns
    assert toxicity.scored(docs, toxicity.train(docs, labels.limit(0))).count() == docs.count()


def test_rare_insults_are_learned(spark):
    rng = random.Random(8)
    insults = ["".join(rng.choices("bdfgjkpqvxyz", k=9)) for _ in range(20)]
    rows = [(i, words(rng, 40) + (f" {insults[i // 2 % 20]}" if i % 2 else "")) for i in range(1000)]
    docs = spark.createDataFrame(rows, DOC)
    # Each insult stands in 20 labelled documents of 800.
    labels = spark.createDataFrame([(i, i % 2) for i in range(800)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.scored(docs, toxicity.train(docs, labels)).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 2 == 1) for i in range(800, 1000)]) > 0.97


@pytest.mark.parametrize("block", [3_000_000, 400])
def test_near_copies_are_the_brute_force_components(spark, block):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "two words", "two  words"]
    for _ in range(12):
        base = words(rng, rng.randrange(4, 70), 5000).split()
        for _ in range(rng.randrange(1, 8)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"n{rng.random()}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = min(root[i], root[j])
    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copies(docs, block_shingles=block).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_overlap_search_finds_all_links():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 30))) for _ in range(80)]
    block = SetBlock(np.concatenate(sets), np.array([len(s) for s in sets]), 60)
    for i, a in enumerate(sets):
        want = [j for j, b in enumerate(sets) if 100 * len(np.intersect1d(a, b)) >= 60 * len(np.union1d(a, b))]
        assert sorted(block.linked(i)) == want


def test_secrets_are_told_from_long_words(spark):
    rng = random.Random(4)  # made-up keys
    rows = [(i, f"see token = {rng.randbytes(16).hex()} or {'longword' * 3} there", "a/b.cfg") for i in range(200)] + [(999, None, None)]
    docs = spark.createDataFrame(rows, DOC + ", source string")
    found = secret_scan.candidates(docs, ["longword"])
    labelled = found.withColumn("label", F.col("before").endswith("token = ").cast("int"))
    got = secret_scan.judged(found, secret_scan.train(labelled.where("doc_id < 100"))).where("doc_id >= 100").collect()
    assert len(got) == 200 and all(r.secret == (r.length == 32) for r in got)


def test_assigned_values_are_candidates():
    # Made-up credentials.
    text = (b'password=h#4!x.Zq, then "db_secret_of_the_shop": "p@ss w" API_KEY = \'a.b$c-9\' '
            b'token: eyJhbGciOi.eyJzdWIiOiIx.c2lnbmF0dXJl. key=abc monkey 0123456789abcdef0123')
    assert [text[a:b] for a, b in secret_scan.places(text)] == [
        b"h#4!x.Zq", b"db_secret_of_the_shop", b"p@ss w", b"a.b$c-9", b"eyJhbGciOi.eyJzdWIiOiIx.c2lnbmF0dXJl", b"0123456789abcdef0123"]


def test_top_k_is_exact_with_ties(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randrange(-3, 4) for _ in range(6)]) for i in range(300)]
    docs = spark.createDataFrame(rows + [(300, None), (301, [None] * 6), (302, [])], "vec_id long, vector array<long>")
    got = {}
    for r in vector_search.nearest(docs, docs.where("vec_id % 50 = 0"), block_rows=70).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(v, rows[q][1], strict=True)), i) for i, v in rows if i != q)
        assert got[q] == [(i, -s) for s, i in scores[:5]]


def test_pseudo_likelihood_prefers_ordered_text(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"{c}{rng.randrange(3)}" for _ in range(40) for c in "abcd")) for i in range(150)]
    model = lm_scoring.train(spark.createDataFrame(rows, DOC))
    shuffled = [(i + 1000, " ".join(rng.sample(t.split(), 160))) for i, t in rows[:20]]
    got = {r.doc_id: r for r in lm_scoring.pseudo_likelihoods(
        spark.createDataFrame(rows[:20] + shuffled + [(5000, None)], DOC), model).collect()}
    assert np.mean([got[i].mean_log_likelihood - got[i + 1000].mean_log_likelihood for i in range(20)]) > 0
    assert got[5000].n_words == 0 and got[5000].mean_log_likelihood is None and got[0].n_words == 160


def test_token_records_round_trip(spark, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's, IT'S. a~b ~ é É,  x y", "<|endoftext|> and <|ENDOFTEXT|>", "long " * 5000, "a..b ., 3.14,"]
    docs = spark.createDataFrame([(i * 7 % 6, t) for i, t in enumerate(texts)], DOC)
    index = token_records.write_token_records(docs, scratch, path, end_id=1)
    plain, start = Tokenizer.from_file(path), 0
    ids = {r.doc_id: r.ids for r in token_records.read_token_records(index, scratch).collect()}
    digests = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_records.record_digests(index, scratch).collect()}
    for r in docs.orderBy("doc_id").collect():
        want = plain.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert ids[r.doc_id] == want
        assert digests[r.doc_id] == (start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)
    record = bytearray(token_records.frame(b"abcd"))
    record[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(record))


def test_token_ids_of_letters_with_marks():
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    plain, encoder = Tokenizer.from_str(definition), token_records.Encoder(definition, 2, 1)
    pairs = ["H\u0331", "J\u030c", "T\u0308", "W\u030a", "Y\u030a"]
    for text in [f"{p}amza {p.lower()}amza, {p}AMZA." for p in pairs] + ["M\u00fcller M\u00dcLLER Mu\u0308ller \u039f\u03a3 \u0130x The THE"]:
        want = plain.encode(text, add_special_tokens=False).ids + [1]
        assert np.frombuffer(encoder.encode(text.encode()), "<u2").tolist() == want


def test_contamination_counts_covered_words(spark):
    item = "The quick brown fox jumps over the lazy dog near a river bank today again"
    docs = spark.createDataFrame([(1, f"intro {item.upper()} outro"), (2, "nothing here"), (3, None), (4, "x " * 500 + item),
                                  (5, "tiny, item"), (6, " ".join(item.split()[:12]))], DOC)
    items = spark.createDataFrame([(10, item), (9, "Tiny item!"), (8, None), (9, "Tiny item!")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(docs, items).collect()}
    assert got == {1: (17, 15, ["10"], True), 2: (2, 0, [], False), 3: (0, 0, [], False), 4: (515, 15, ["10"], False),
                   5: (2, 2, ["9"], True), 6: (12, 0, [], False)}
    assert decontamination.contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_contamination_of_rows_that_share_an_id(spark):
    item = " ".join(f"term{i}" for i in range(15))
    text = "x " * 270 + item
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (2, "y " * 10 + item), (3, "x"), (3, "x")], DOC)
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(docs, items).collect()}
    assert got == {1: (570, 30, ["10"], True), 2: (310, 30, ["10"], True), 3: (2, 0, [], False)}
    assert {r.doc_id for r in decontamination.without_contaminated(docs, items).collect()} == {3}


def test_languages_and_mixtures(spark):
    rng = random.Random(7)
    stems = {"xx": ["bar", "tor", "gan", "mil"], "yy": ["ui", "eau", "ool", "iis"]}
    text = {k: lambda n, v=v: " ".join(rng.choice(v) + rng.choice(v) for _ in range(n)) for k, v in stems.items()}
    rows = [(i, text[k](30), k) for i in range(100) for k in stems]
    model = language_id.train(spark.createDataFrame(rows, DOC + ", lang string"))
    got = language_id.identified(spark.createDataFrame([(1, text["xx"](9)), (2, text["yy"](9)), (3, None), (4, "12 !")], DOC), model)
    assert [r.lang_pred for r in got.orderBy("doc_id").collect()] == ["xx", "yy", "und", "und"]
    mixed = model.mixture(text["xx"](60) + " " + text["yy"](20))
    assert set(mixed) == {"xx", "yy"} and 0.6 < mixed["xx"] < 0.9 and set(model.mixture(text["xx"](60))) == {"xx"}


def test_digest_of_kept_lines_is_stable(spark):
    docs = spark.createDataFrame([(1, "é\nb")], DOC)
    kept = LineIndex.empty(spark).add(docs).clean(docs).select(F.sha2(F.col("kept").cast("binary"), 256)).first()[0]
    assert kept == hashlib.sha256("é\nb".encode()).hexdigest()
