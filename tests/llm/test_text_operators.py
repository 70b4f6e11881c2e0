"""The text operators against brute force, on small rows that include odd ones."""

import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchcast.llm import (bpe, credentials, licenses, near_duplicates, packing, perplexity, quality,
                           word_order)
from pitchcast.session import shared_dir

# Made up for the tests: no real text, account or credential.
ODD_TEXTS = [
    None, "", " ", "a", "don't 'S 's  two\n\nlines\t", "é😀 PASSWORD = 'abcdef' " + "ab" * 12,
    "x y " * 2000, "token=token:abcdefg AKIA" + "Q" * 16 + " user=joe https://a.b/c api_key=zz9zz9",
    "login: bob and https://x.y/ alone", "CC BY cc-by. All rights\nreserved", "<|endoftext|> end",
    "one two three four five six seven eight nine ten " * 3,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(ODD_TEXTS)] + [(5, ODD_TEXTS[5], "x", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_chars int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_encoding_equals_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(bpe.tokenizer_path())
    own = bpe.Tokenizer(spark)
    rows = docs.withColumn("ids", own.encode(docs["text"]))
    for row in rows.withColumn("back", own.decode(rows["ids"])).collect():
        if row["text"] is None:
            assert row["ids"] is None and row["back"] is None
            continue
        expected = known.encode(row["text"], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected
        assert row["back"] == row["text"]


def test_credential_spans(docs, empty):
    patterns = [r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                r"([A-Za-z0-9+/_.=-]+)", "AKIA[A-Z0-9]+", "[0-9a-f]+"]
    valid = [lambda m: len(m[2]) >= 6, lambda m: len(m[0]) >= 20, lambda m: len(m[0]) >= 24]
    found = credentials.find_spans(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        text = ODD_TEXTS[row["doc_id"]] or ""
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns)
                          for m in re.finditer(p, text) if valid[k](m))
        assert [tuple(s) for s in row["spans"] if s["kind"] < 3] == expected
    kinds = {row["doc_id"]: {credentials.KINDS[s["kind"]].name for s in row["spans"]}
             for row in found}
    assert kinds[7] == {"access", "account", "address", "assign"}
    assert kinds[8] == set()  # an account and an address, but no secret near them
    assert credentials.find_spans(empty).count() == 0


def test_redaction_keeps_everything_else(docs):
    texts = {r["doc_id"]: r["text"] for r in credentials.redact(docs).collect()}
    assert texts[0] is None and texts[8] == ODD_TEXTS[8]
    assert texts[5] == "é😀 [secret]' [secret]"


def test_license_phrases_and_notices(spark, docs, empty):
    notice = licenses.NOTICES["mit"].replace("free of charge", "free of any charge")
    more = docs.select("doc_id", "text").union(
        spark.createDataFrame([(99, f"Some words first. {notice} and more")], "doc_id long, text string"))
    found = {r["doc_id"]: r for r in licenses.find_licenses(more).collect()}
    assert [n["label"] for n in found[99]["notices"]] == ["mit"]
    assert sorted(tuple(p) for p in found[9]["places"]) == [(0, "cc-by"), (2, "cc-by"), (4, "reserved")]
    assert found[0]["n_words"] == 0 and found[6]["n_words"] == 4000
    assert licenses.find_licenses(docs).count() == docs.count()
    assert licenses.find_licenses(empty).count() == 0


def test_notices_with_any_word_changed(spark):
    rows = []
    for label, notice in licenses.NOTICES.items():
        words = notice.split()
        # Without "ShareAlike" a text fits the other notice of the same family.
        rows += [(f"{label} {i}", " ".join(["before", *words[:i], "changed", *words[i + 1:], "after"]))
                 for i in range(len(words)) if words[i] != "Attribution-ShareAlike"]
        rows.append((f"{label} whole", notice))
    rows.append(("none", "the terms of the contract, provided that the following conditions are met"))
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    for row in licenses.find_licenses(docs).collect():
        expected = [] if row["doc_id"] == "none" else [row["doc_id"].split()[0]]
        assert [n["label"] for n in row["notices"]] == expected, row["doc_id"]


def test_packing_places_every_token_once(spark, docs, empty):
    tokenizer = bpe.Tokenizer(spark)
    encoded = docs.where("text is not null").dropDuplicates(["doc_id"])
    encoded = encoded.select("doc_id", tokenizer.encode(encoded["text"]).alias("ids"))
    ids = {r["doc_id"]: bytes(r["ids"]) + b"\1\0\0\0" for r in encoded.collect()}
    pieces = packing.pack(encoded, window=256).toPandas()
    for doc, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        assert (own.start == own.length.cumsum() - own.length).all()
        assert own.length.sum() * 4 == len(ids[doc])
        for p in own.itertuples():
            assert zlib.crc32(ids[doc][4 * p.start:4 * (p.start + p.length)]) == p.ids_crc32
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 256
    assert packing.pack_texts(empty).count() == 0


def test_plan_wastes_little():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.clip(rng.lognormal(4, 1, 50_000), 1, 256).astype(int), minlength=257)
    plan = packing.plan_combinations(counts)
    used = np.zeros(257, int)
    for classes, times in plan:
        assert packing.CLASSES - packing.LARGEST_GAP <= sum(classes) <= packing.CLASSES
        np.add.at(used, list(classes), times)
    assert (used <= counts).all() and used.sum() > 0.9 * counts.sum()


def test_near_duplicates_by_brute_force(spark, empty):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(100 + i, t) for i, t in enumerate([None, "", "", "one", "one", "two words"])]
    for base in range(12):
        text = rng.choice(words, 200).tolist()
        for copy in range(base % 5 + 1):
            text = list(text)
            text[int(rng.integers(200))] = f"new{base}{copy}"
            rows.append((len(rows) + 1000, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    of = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    runs = {i: set(near_duplicates.elements(t or "").tolist()) or {t or ""} for i, t in rows}
    alike = {i: {j for j in runs if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j])} for i in runs}
    for i in runs:
        seen, todo = set(), [i]
        while todo:
            at = todo.pop()
            if at not in seen:
                seen.add(at)
                todo += alike[at]
        assert of[i] == min(seen)
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_copies_alike_only_through_their_original_are_one_class(spark):
    rng = np.random.default_rng(8)
    original = [f"w{i}" for i in range(600)]
    texts = [original]
    for copy in range(300):
        text = list(original)
        for place in rng.choice(120, 11, replace=False) * 5:
            text[place] = f"new{copy}"
        texts.append(text)
    rows = [(1000 - i, " ".join(t)) for i, t in enumerate(texts)]
    runs = [near_duplicates.elements(t) for _, t in rows]
    assert all(near_duplicates.similarity(runs[0], r) >= 0.8 for r in runs[1:])
    assert near_duplicates.similarity(runs[1], runs[2]) < 0.8
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = near_duplicates.near_duplicate_classes(docs)
    assert classes.select("class_id").distinct().count() == 1


def test_large_groups_are_split_without_losing_similar_texts(spark):
    rng = np.random.default_rng(9)
    common, rows = [f"c{i}" for i in range(150)], []
    for i in range(400):
        text = common + [f"own{i}_{k}" for k in range(100)]
        other = list(text)
        other[int(rng.integers(150, 250))] = "changed"
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert all(r["class_id"] == r["doc_id"] // 2 * 2 for r in found)


def test_chains_of_similar_texts_are_followed_to_their_ends(spark, monkeypatch):
    # Each text is similar only to the one before and the one after it.
    monkeypatch.setattr(near_duplicates, "BLOCK_ELEMENTS", 200)
    rows = [(1000 * chain + i, " ".join(f"w{chain}_{k}" for k in range(20 * i, 20 * i + 200)))
            for chain in range(8) for i in range(60)]
    runs = [near_duplicates.elements(t) for _, t in rows[:3]]
    assert near_duplicates.similarity(runs[0], runs[1]) >= 0.8 > near_duplicates.similarity(runs[0], runs[2])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    assert all(r["class_id"] == r["doc_id"] // 1000 * 1000 for r in found)


def test_joining_links_by_brute_force():
    rng = np.random.default_rng(10)
    texts = []
    for _ in range(40):
        size = int(rng.integers(4, 60))
        text = np.arange(size, dtype="<u4")
        text[rng.random(size) < 0.1] += np.uint32(rng.integers(1000, 1003) * 100)
        texts.append(text)

    def classes(links) -> list[int]:
        of = list(range(len(texts)))
        for a, b in links:
            of = [of[a] if c == of[b] else c for c in of]
        return [of.index(c) for c in of]

    every = [(a, b) for a in range(40) for b in range(a)
             if near_duplicates.similarity(texts[a], texts[b]) >= near_duplicates.SIMILARITY]
    found = list(near_duplicates.joining_links(texts))
    assert set(found) <= set(every) | {(b, a) for a, b in every}
    assert classes(found) == classes(every) and len(found) == 40 - len(set(classes(every))) < len(every)


def test_one_row_of_each_class_stays(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(3, text), (3, text), (3, other), (7, text + " more"), (None, other + " more"),
            (None, "alone"), (9, None), (8, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class_id string")
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept.collect()), key=str) == sorted(
        [(3, text), (3, other), (0, "alone"), (8, "")], key=str)
    classes = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((r["doc_id"] or 0, r["class_id"] or 0) for r in classes) == [
        (0, 0), (0, 3), (3, 3), (3, 3), (3, 3), (7, 3), (8, 8), (9, 8)]


def test_quality_learns_from_labels(spark, docs, empty):
    rng = np.random.default_rng(5)

    def plain() -> str:
        return " ".join(rng.choice(["the", "game", "was", "won", "late", "by", "two"], 40))

    rows = [(i, plain() if i % 2 else plain().upper() + "!!", i % 2) for i in range(400)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.fit_from_labels(known, known)
    scored = known.withColumn("score", quality.score(spark, weights, known["text"]))
    right = scored.where(quality.held_out(scored["doc_id"])).where("(score >= 0.3) = (quality = 1)")
    assert right.count() == known.where(quality.held_out(known["doc_id"])).count()
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.score(spark, weights, docs["text"])).collect())
    assert not quality.fit_from_labels(empty, known).any()


def test_rule_measures_by_brute_force(docs, empty):
    judged = perplexity.judge(docs.withColumn("lang", docs["spans"])).collect()
    assert len(judged) == docs.count()
    for row in judged:
        text = ODD_TEXTS[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = {r: runs.count(r) for r in set(runs)}
        again = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(again))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(again) > 20 * len(words))
    assert perplexity.judge(empty.withColumn("lang", empty["spans"])).count() == 0


def test_shuffled_and_unknown_words_are_rejected(spark):
    # Made up for the test: texts in which one of five words follows each word, and noise.
    rng = np.random.default_rng(4)

    def chain() -> list[str]:
        return [f"w{i}" for i in np.cumsum(rng.integers(1, 6, 80)) % 60]

    def unknown() -> list[str]:
        return [f"w{i}" for i in rng.integers(100, 10**6, 80)]

    texts = [chain() for _ in range(300)] + [rng.permutation(chain()).tolist() for _ in range(8)]
    texts += [unknown() for _ in range(8)]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    judged = [r for r in perplexity.judge(docs).collect() if not r["base_failed"]]
    good = [r["kept"] for r in judged if r["doc_id"] < 300]
    bad = [r["kept"] for r in judged if r["doc_id"] >= 300]
    assert len(bad) > 12 and not any(bad)
    assert sum(good) > 0.97 * len(good)


def test_model_chances_sum_to_one():
    codes, counts = np.unique(np.concatenate([perplexity.trigrams(t) for t in (
        "the cat sat on the mat", "a dog ran to the cat")]), return_counts=True)
    model = perplexity.fit(codes, counts.astype(float))
    context = codes[3] >> 7
    wanted = (context << 7) | np.arange(128)
    seen = np.isin(wanted, codes)
    chance = np.exp(model.log_unseen[context] + model.log_pair[wanted & 0x3FFF])
    chance[seen] = np.exp(model.log_chance[np.searchsorted(codes, wanted[seen])])
    assert chance.sum() == pytest.approx(1, abs=1e-3)


def test_word_order_by_brute_force_and_in_little_space(spark, monkeypatch):
    # Made up for the test: random words, of which some occur in many texts, and a copied text.
    rng = np.random.default_rng(6)
    texts = [" ".join(f"word{i}" for i in rng.zipf(1.3, 300) % 5000) for _ in range(300)]
    texts += [texts[0], "", None, "alone"]
    pairs = {t: Counter(zip(["", *t.split()], t.split())) for t in texts if t}
    known = {p: n for p, n in Counter(p for own in pairs.values() for p in own).items() if n > 1}
    ends, kinds = Counter(w for _, w in known), Counter(b for b, _ in known)
    total = Counter()
    for (before, _), n in known.items():
        total[before] += n

    def log_chance(before: str, word: str) -> float:
        single = (ends[word] + 0.5) / (len(known) + 0.5 * (len(ends) + 1))
        if before not in total:
            return np.log(single)
        others = max(known.get((before, word), 1) - 1.75, 0)
        return np.log((others + 0.75 * kinds[before] * single) / total[before])

    expected = {t: -sum(n * log_chance(*p) for p, n in own.items()) / own.total()
                for t, own in pairs.items()}
    # Several cells and batches, and fewer buckets than cells.
    monkeypatch.setattr(word_order, "_CELL_CHARS", 100_000)
    monkeypatch.setattr(word_order, "_MOST_BUCKETS", 4)
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)

    def stored() -> int:
        return sum(f.stat().st_size for f in Path(shared_dir(spark)).rglob("*") if f.is_file())

    before = stored()
    found = word_order.word_perplexities(docs, F.col("text"))
    assert stored() - before < sum(map(len, expected))
    told = docs.distinct().join(found, F.xxhash64("text") == found["text_hash"]).collect()
    assert {r["text"]: r["word_log_ppl"] for r in told} == pytest.approx(expected, rel=1e-8)
    assert found.count() == len(expected)


def test_sums_of_a_text_are_added_up_over_cells(monkeypatch):
    names = pd.DataFrame({"batch": [1], "size": [2], "packed": [b"names"]})
    rows = word_order._packed_sums([1, 1, 2, 2], [np.array(x, np.uint64) for x in (
        [1], [2, 3], [4, 5], [6])])

    def added(held: int) -> list[tuple]:
        monkeypatch.setattr(word_order, "_HELD_SUMS", held)
        found = pd.concat(word_order._added_up(iter([rows[:3], pd.concat([names, rows[3:]])])))
        return sorted((b, next(word_order._unpack(p, -n, word_order._SUM)).tolist())
                      for b, n, p in found[found["size"] < 0].itertuples(index=False)) + [
            tuple(r) for r in found[found["size"] > 0].itertuples(index=False)]

    assert added(4) == [(1, [3, 3]), (2, [10, 5]), (1, 2, b"names")]
    assert added(2) == [(1, [3, 3]), (2, [4, 5]), (2, [6]), (1, 2, b"names")]


def test_word_pairs_take_few_bytes_however_many_cells_there_are():
    rng = np.random.default_rng(7)
    frequent = np.unique(rng.integers(1, 1 << 36, 3000, np.uint64))
    ranks = np.arange(len(frequent), dtype=np.uint64)
    words = [word_order._numbers(frequent[rng.zipf(1.3, 400) % len(frequent)], frequent, ranks)
             for _ in range(500)]
    pairs = Counter((b, w) for own in words for b, w in {*zip([0, *own.tolist()], own.tolist())})
    for side in (1, 12):
        cells = pd.DataFrame(word_order._dealt(words, side), columns=["cell", "size", "packed"])
        assert cells["packed"].str.len().sum() < 5 * cells["size"].sum()
        found = {}
        for _, cell in cells.groupby("cell"):
            _, before, word, texts, _ = word_order._pairs(cell, side)
            found |= dict(zip(zip(before.tolist(), word.tolist()), texts.tolist()))
        assert found == pairs
