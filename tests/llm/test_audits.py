"""Quality rules, centroid clustering and source divergence against plain brute-force versions.

The rows are made up for the tests and include nulls in every column, empty and long texts, ties,
repeated rows, and extra columns whose names clash with those that the operators use.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightlake.llm import centroids, divergence, rules

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    some = lambda n: " ".join(draw.choice(["Oak", "elm", "été", "日本", "fir#", "Ünd", "a<b>", "don't"]) + draw.choice("abcdefgh\n") for _ in range(n))
    texts = [some(draw.randint(1, 90)) for _ in range(70)]
    texts += [None, "", " \n ", "one", "a b c d e", "a b c d e a b c d e", "x " * 12, "SHOUT! " * 20, "same line\n" * 8, some(20_000), "𝔸 x😀y"]
    out = [(i, t, ["en", "de", None, ""][i % 4] if i % 5 else "en", [None, "b", "a", "é", ""][i % 5] if i % 3 else "hot", 1, "x", 2) for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, "no id", "xx", None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term long, hash string, words int").repartition(3)


def measured(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}))


def test_rule_measurements(documents, rows):
    found = rules.rule_ledger(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, found)) == Counter((r[0], *measured(r[1])) for r in rows)


def test_policies_and_ablations(documents):
    ledger = rules.rule_ledger(documents)
    stored = ledger.collect()
    fails = {r.name: {i for i, row in enumerate(stored) if row["failures"] >> n & 1} for n, r in enumerate(rules.RULES)}
    assert all(fails[name] for name in ("few_words", "repeated_words", "symbols", "capitals", "repeated_lines"))
    strict = rules.Policy("strict", 2, ("symbols", "few_words", "capitals"))
    assert ledger.where(~rules.rejected(strict)).count() == len(stored) - len(set().union(*(fails[n] for n in strict.rules)))
    for r in rules.ablations(ledger, (rules.PROSE, strict)).collect():
        own = rules.PROSE.rules if r["policy"] == "prose" else strict.rules
        others = set().union(*(fails[n] for n in own if n != r["rule"]))
        assert (r["n_failed"], r["n_only"], r["n_rejected"]) == (len(fails[r["rule"]]), len(fails[r["rule"]] - others), len(fails[r["rule"]] | others))


def test_clusters(spark):
    draw = np.random.default_rng(4)
    made = [(i, (draw.integers(0, 6, 8) / 256 + i % 3).tolist()) for i in range(400)]  # coarse values, so that distances tie
    made += [made[5], made[5], (None, made[7][1]), (None, None)]
    unusable = [(900, [1.0] * 7), (901, [*made[0][1][1:], None]), (902, [math.nan] * 8), (903, [math.inf] * 8), (904, [1e9] * 8), (905, [])]
    frame = spark.createDataFrame([(*r, 1, "x") for r in made + unusable], "vec_id long, embedding array<double>, label int, cluster string").repartition(3)
    found = centroids.with_inertia(*centroids.cluster_vectors(frame, clusters=12, width=8)).collect()

    good = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in made if v]
    order = sorted(good, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1].astype(np.int32).tobytes()))
    middle = np.array([v for _, v in order[:12]])
    vectors = np.array([v for _, v in good])
    for turn in range(6):
        apart = ((vectors[:, None] - middle) ** 2).sum(axis=2)
        cluster = apart.argmin(axis=1)
        if turn < 5:
            middle = np.array([vectors[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else middle[c] for c in range(12)])
    distance = apart.min(axis=1)
    expected = Counter((i, c, d, distance[cluster == c].sum(), distance.sum(), hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest())
                       for (i, _), c, d in zip(good, cluster, distance, strict=True))
    assert Counter(map(tuple, found)) == expected


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0]), (3, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    found = centroids.with_inertia(*centroids.cluster_vectors(frame, width=2)).collect()
    assert {r["distance"] for r in found} == {0} and len({r["cluster"] for r in found}) == 2
    assert centroids.with_inertia(*centroids.cluster_vectors(frame.limit(0), width=2)).count() == 0


def billionths(times, total):
    return 1 + 10**9 * (times + 1) // total


def expected_divergences(rows, least, top):
    found, langs = {}, {}
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        found.setdefault((lang or "", source or ""), Counter()).update(terms)
        langs.setdefault(lang or "", Counter()).update(set(terms))
    for lang, documents in langs.items():
        kept = [t for t in documents if documents[t] >= least]
        counts = {s: [c[t] for t in kept] for (own, s), c in found.items() if own == lang}
        usual = [sum(c) for c in zip(*counts.values(), strict=True)]
        share = lambda c, n=len(kept): [billionths(x, sum(c) + n) for x in c]
        for source, own in counts.items():
            pairs = [(sum((p - q) ** 2 // q for p, q in zip(share(own), share(other), strict=True)), s) for s, other in counts.items() if s != source]
            terms = [((p - q) ** 2 // q, t) for t, c, p, q in zip(kept, own, share(own), share(usual), strict=True) if c and p > q]
            for part, items in ("pair", pairs), ("term", terms):
                ranked = sorted(items, key=lambda r: (-r[0], r[1].encode()))
                yield from ((lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked[:top if part == "term" else None], 1))


@pytest.mark.parametrize("size", [(32, 2048), (2, 3)])  # the second cuts the matrix into many blocks
def test_divergence(documents, rows, monkeypatch, size):
    monkeypatch.setattr(divergence, "ROWS", size[0])
    monkeypatch.setattr(divergence, "COLUMNS", size[1])
    found = divergence.audit_sources(documents, top_terms=6).collect()
    assert Counter(map(tuple, found)) == Counter(expected_divergences(rows, 3, 6))


def test_tree_prices_empty_quadrants_together():
    draw = np.random.default_rng(6)
    for rows, columns, more in (1, 1, 0), (5, 70, 3), (9, 1, 0), (6, 0, 4):
        filled = draw.random((rows, columns)) < 0.1
        smallest = draw.integers(1, 50, rows)
        shares = np.where(filled, draw.integers(50, 10**9, (rows, columns)), smallest[:, None])
        found = divergence.joint_divergences(shares, smallest, filled, rows, 0, more)
        whole = np.concatenate([shares, np.repeat(smallest[:, None], more, axis=1)], axis=1)
        expected = np.array([[((p - q) ** 2 // q).sum() for q in whole] for p in whole])
        assert (found == expected).all()


def test_empty_tables(documents):
    none = documents.limit(0)
    assert rules.rule_ledger(none).count() == 0 and rules.ablations(rules.rule_ledger(none)).count() == 0
    assert divergence.audit_sources(none).count() == 0
    assert divergence.audit_sources(documents.withColumn("text", F.lit(None).cast("string"))).where("value <> 0").count() == 0
