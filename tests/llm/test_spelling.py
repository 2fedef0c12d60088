"""Spelling variants of made-up words, compared with all pairs in plain Python."""

from __future__ import annotations

import random
from collections import Counter

from roomledger.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts):
    """All fields by comparing every pair of words."""
    counts = Counter(w for t in texts for w in spelling._RUN.findall(spelling.ascii_lower(t or "")))
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    best = {w: min(v, key=lambda x: (-kept[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in best.items() if kept[f] >= 2 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}


def variants(spark, texts):
    docs = spark.createDataFrame([(t, 7) for t in texts], "text string, word int")
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}


def made_up_texts():
    rng = random.Random(4)
    texts = []
    for _ in range(60):
        word = "".join(rng.choice("abcdeéß") for _ in range(rng.randint(5, 9)))
        times = rng.choice((3, 6, 12, 40))
        for _ in range(5):
            texts.append(f"{word.upper() if word.isascii() else word}, " * times)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", word[at] + "b"]) + word[at + 1:]
            times = max(3, times // 2)
    return texts


def test_variants_equal_all_pairs(spark, monkeypatch):
    texts = made_up_texts() + [None, "", "12 !?", "abcd " * 9, "Straße straße STRAßE ", "x" * 30_000 + " ", "aa" * 3000]
    wanted = plain(texts)
    assert any(form and root != form for form, root, *_ in wanted.values())
    assert variants(spark, texts) == wanted
    # Blocks cut into parts, and counts passed on early, give the same.
    monkeypatch.setattr(spelling, "_BLOCK_LETTERS", 30)
    monkeypatch.setattr(spelling, "_COUNTED", 10)
    assert variants(spark, texts) == wanted


def test_no_words_no_variants(spark):
    assert variants(spark, [None, ""]) == {} and variants(spark, []) == {}
