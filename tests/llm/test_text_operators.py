"""Language identification, licence scans, SimHash and mixing on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm import language_id, licenses, mixing, simhash

LONG = "wide open fields " * 40_000
#: Made-up sentences in two invented languages, and odd texts.
ODD = [None, "", " ", "\n\t", "12 + 34", "é", "A", LONG, "A  B\x0bC", "same text", "same text"]


def words(seed: int, letters: str, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


def odd_docs(spark, texts=ODD):
    """Texts with null and repeated ids, and columns that share names with results."""
    rows = [(None if i == 3 else i, t, None if i % 3 == 0 else f"s{i % 2}", "x", i, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fingerprint string, n_words int, score double")


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcdeo", "bb": "stuvxo"}
    rows = [(lang, words(i, chars, 30)) for i in range(40) for lang, chars in letters.items()]
    model = language_id.fit(spark.createDataFrame(rows + [(None, "abc"), ("aa", None), ("bb", "")], "lang string, text string"))
    assert model.languages == ["aa", "bb"]
    fresh = spark.createDataFrame([(lang, words(1000 + i, chars, 8)) for i in range(20) for lang, chars in letters.items()], "want string, text string")
    found = fresh.withColumn("f", language_id.language(model, fresh)).select("want", "f.*").collect()
    assert all(r.want == r.lang and 0 <= r.score <= 1 for r in found)
    few = language_id.fit(spark.createDataFrame(rows, "lang string, text string"), in_all=1)
    assert few.languages == ["aa", "bb"]  # the bound on all texts leaves each language one


def grams(text: str) -> set[str]:
    return {text[i:i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}


def test_scores_match_a_plain_kernel_regression(spark):
    texts = [(lang, words(i, chars, 12)) for i in range(6) for lang, chars in {"aa": "abcdeo", "bb": "stuvxo", "cc": "abstxo"}.items()]
    kernel = lambda a, b: len(grams(a) & grams(b)) / math.sqrt(len(grams(a)) * len(grams(b)))
    known = np.array([[kernel(a, b) for _, b in texts] for _, a in texts])
    wanted = np.array([[1 if lang == name else -1 for name in ("aa", "bb", "cc")] for lang, _ in texts])
    # With every text a landmark, the regression is kernel ridge regression itself.
    weights = np.linalg.solve(known + 0.01 * len(texts) / 3 * np.eye(len(texts)), wanted)
    model = language_id.fit(spark.createDataFrame(texts, "lang string, text string"))
    fresh = spark.createDataFrame([(words(100 + i, "abcstuxo", 9),) for i in range(12)], "text string")
    for text, found in fresh.withColumn("f", language_id.language(model, fresh)).collect():
        values = np.array([kernel(text, b) for _, b in texts]) @ weights
        assert found.lang == ("aa", "bb", "cc")[values.argmax()]
        assert found.score == pytest.approx((values.max() + 1) / 2, abs=0.01)


def test_languages_of_very_long_texts(spark):
    """Two invented languages with the same letters, told apart by how often they follow each other."""
    letters = {"aa": "abcdefghijklmnopqrstuvwxyz" + "aeiou" * 12, "bb": "abcdefghijklmnopqrstuvwxyz" + "szrkt" * 12}
    rows = [(lang, words(i, chars, 300)) for i in range(20) for lang, chars in letters.items()]
    model = language_id.fit(spark.createDataFrame(rows, "lang string, text string"))
    long = spark.createDataFrame([(lang, words(99, chars, n)) for lang, chars in letters.items() for n in (10, 10_000, 550_000)], "want string, text string")
    found = long.select("want", F.length("text").alias("n"), language_id.language(model, long).alias("f")).collect()
    assert max(r.n for r in found) > 3_000_000
    assert [r.f.lang for r in found] == [r.want for r in found]


def test_languages_of_odd_texts(spark):
    docs = odd_docs(spark)
    model = language_id.fit(spark.createDataFrame([("aa", "one two"), ("bb", "drei vier")], "lang string, text string"))
    found = [tuple(r.f) for r in docs.withColumn("f", language_id.language(model, docs)).orderBy("n_words").collect()]
    assert [lang == "und" for lang, _ in found] == [not t or not any(map(str.isalpha, t)) for t in ODD]
    assert all(score == 0 for lang, score in found if lang == "und")
    nothing = language_id.fit(docs.limit(0).withColumn("lang", F.lit("aa")))
    assert {r.f.lang for r in docs.withColumn("f", language_id.language(nothing, docs)).collect()} == {"und"}


def test_licence_places_match_a_plain_search(spark):
    texts = ODD + ["MIT License, mit-license mit LICENSE", "cc by-nc 4.0 CC BY", "gnu general public licensed", "Éapache license apache license",
                   "GNU\nGeneral...Public (License) gnu general public license"]
    found = {r.n: r for r in licenses.scan(odd_docs(spark, texts).withColumn("doc_id", F.col("n_words"))).withColumnRenamed("doc_id", "n").collect()}
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = sorted((phrase, at) for phrase in licenses.NAMES | licenses.NOTICES for at in range(len(split))
                      if split[at:at + len(phrase.split())] == phrase.split())
        assert (found[i].n_words, sorted((n.phrase, n.word) for n in found[i].notices)) == (len(split), want)


@pytest.mark.parametrize("text, labels, permissive", [
    ("MIT", {"mit"}, True), ("GPL-3.0-only OR MIT AND Apache-2.0 */", {"gpl", "mit", "apache"}, True),
    ("(GPL-2.0+ OR MIT) AND MPL-2.0", {"gpl", "mit", "mpl"}, False), ("GPL-2.0-only WITH Classpath-exception-2.0", {"gpl"}, True),
    ("CC-BY-SA-4.0", {"cc-by-sa"}, False), ("EUPL-1.2", {"eupl"}, False), ("OSL-3.0 OR GPLv2", {"osl", "gpl"}, False),
    ("GPL-2.0-only WITH Linux-syscall-note", {"gpl"}, False), ("Apache-2.0 WITH LLVM-exception", {"apache"}, True),
    ("LicenseRef-Acme AND MIT", {"licenseref-acme", "mit"}, False), ("CC-BY-4.0 or CC0-1.0", {"cc-by", "cc0"}, True),
    ("Zlib and", {"zlib"}, True), ("((MIT", {"mit"}, True), ("MIT see the file", {"mit"}, True)])
def test_licence_expressions(text, labels, permissive):
    assert licenses.evaluate(text) == licenses.Terms(frozenset(labels), permissive)
    assert [licenses.evaluate(t) for t in (") or", "", "see the LICENSE file", "TBD", "mitigated")] == [None] * 5


def test_identifier_tags(spark):
    docs = odd_docs(spark, ["// SPDX-License-Identifier: MIT OR GPL-2.0-only\ncode", "spdx license identifier", None])
    found = [[(e.labels, e.permissive) for e in r.expressions] for r in licenses.scan(docs).orderBy("doc_id").collect()]
    assert found == [[(["gpl", "mit"], True)], [], []]
    joined = "/* SPDX-License-Identifier: MIT */ a(); /* SPDX-License-Identifier: GPL-2.0-only */ b(); // spdx-license-identifier: Zlib OR"
    assert [e.labels for e in licenses.scan(odd_docs(spark, [joined])).first().expressions] == [["mit"], ["gpl"], ["zlib"]]


def plain_fingerprint(text: str | None) -> int:
    split = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(split[i:i + 3]) for i in range(max(1, len(split) - 2))] if split else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    for text in [*ODD[:7], *ODD[8:], words(1, "abcdÉ", 500), "A b c D"]:
        assert simhash.fingerprint_of(text) % (1 << 64) == plain_fingerprint(text)


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(150)] + [0, 0, (1 << 64) - 1]
    for _ in range(400):  # chains and a dense group of near prints
        base = draw.choice(prints[:12] if draw.random() < 0.7 else prints)
        prints.append(base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))))
    ids = draw.sample(range(10_000), len(prints))
    root = dict(enumerate(range(len(prints))))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                old, new = root[i], root[j]
                root = {k: new if r == old else r for k, r in root.items()}
    least = {r: min(ids[k] for k in root if root[k] == r) for r in set(root.values())}
    docs = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p, "x") for i, p in zip(ids, prints)], "doc_id long, fingerprint long, component_id string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {ids[k]: least[r] for k, r in root.items()}


def test_one_of_each_group_stays(spark):
    kept = simhash.one_of_each(odd_docs(spark))
    assert kept.columns == odd_docs(spark).columns
    assert sorted(r.n_words for r in kept.collect()) == [0, 4, 5, 6, 7, 8, 9]
    assert simhash.one_of_each(odd_docs(spark).limit(0)).count() == 0
    twice = odd_docs(spark).unionByName(odd_docs(spark))
    assert simhash.one_of_each(twice).count() == 7


def test_targets_share_what_full_sources_leave(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, None: 400}
    found = {r.source: r.target for r in mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long"), [5, 2, 1], 1.5, 2).collect()}
    weights, want, open_ = {"a": 5, "b": 2, "c": 1, None: 5}, {}, set(sizes)
    while True:
        left = 1.5 * sum(sizes.values()) - sum(want.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            break
        want |= {s: 2.0 * sizes[s] for s in full}
        open_ -= full
    assert found == pytest.approx(want | share)


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), int(draw.lognormvariate(4, 1)) if i % 50 else 0, "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    mixed = mixing.mix(docs, weights=(1, 3, 2), share=1.2).collect()
    assert len(mixed) == len(rows) and max(r.copies for r in mixed) <= 2
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.copies * r.size
        assert r.size or r.copies == 1
    assert all(math.isclose(taken[r.source], r.target, rel_tol=0.001) for r in mixed)
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix(docs.repartition(5), weights=(1, 3, 2), share=1.2).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0
    assert {r.copies for r in mixing.mix(docs.filter("size = 0")).collect()} == {1}
