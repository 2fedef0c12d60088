"""Divergence of made-up sources, compared with a term-by-term sum in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from roomledger.llm import divergence


def plain(docs, max_rank=200):
    counts, holding, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        terms = [t.decode() for t in divergence.terms_of(text)]
        sources[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    rows = set()
    for lang, names in sources.items():
        kept = [t for t, n in holding[lang].items() if n >= 3]

        def shares(used):
            size = sum(used[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (used[t] + 1) // size for t in kept}
        share = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum((share[s][t] - share[o][t]) ** 2 // share[o][t] for t in kept), o) for o in names - {s}]
            terms = [(-((share[s][t] - whole[t]) ** 2 // whole[t]), t) for t in kept
                     if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:max_rank])):
                rows |= {(lang, s, part, item, -value, k) for k, (value, item) in enumerate(found, 1)}
    return rows


def found(spark, docs):
    table = spark.createDataFrame([(*d, "x") for d in docs], "lang string, source string, text string, term string")
    rows = [tuple(r) for r in divergence.source_divergence(table).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_divergence_equals_plain_sums(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}{c}" for a in "abcdefg" for b in "uvwxyzé" for c in "klmn"]
    docs = [(rng.choice(["xa", "xb"]), f"s{rng.choice([0, 0, 0, 1, 2, 3])}",
             " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(len(vocabulary))], k=rng.randint(1, 200))))
            for _ in range(80)]
    docs += [("xa", "empty", None), ("xa", None, "AUK auk"), (None, None, None), ("xc", "s0", "rare"), ("xc", "s1", ""),
             *[("xd", "alone", "same words")] * 4, ("xa", "s1", "auk " * 50_000)]
    wanted = plain(docs)
    assert found(spark, docs) == wanted
    # Terms dealt into several groups, and counts passed on early, give the same.
    monkeypatch.setattr(divergence, "_TERMS_TOGETHER", 30)
    monkeypatch.setattr(divergence, "_CELLS", 100)
    monkeypatch.setattr(divergence, "_COUNTED", 50)
    assert found(spark, docs) == wanted


def test_no_documents_no_rows(spark):
    assert found(spark, []) == set()
