"""Benchmark passages in small made-up texts, compared with plain Python."""

from __future__ import annotations

import random
import re

from roomledger.llm import decontamination

WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
DOCS = "doc_id bigint, text string, n_words string"


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def plain(text, items):
    own = [w.lower() for w in WORD.findall(text or "")]
    hit, found = set(), set()
    for item_id, item in items:
        wanted = [w.lower() for w in WORD.findall(item or "")]
        size = min(10, len(wanted))
        for k in range(len(wanted) - size + 1 if wanted else 0):
            for i in range(len(own) - size + 1):
                if own[i:i + size] == wanted[k:k + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
    return len(own), sorted(hit), sorted(found)


ITEMS = [(1, " ".join(words(25, 1))), (2, " ".join(words(25, 1)[5:] + words(8, 2))), (3, "Only four words, here"),
         (4, None), (5, ""), (6, "é"), (3, " ".join(words(12, 3))), (10, " ".join(words(25, 1)))]
TEXTS = [" ".join(words(30, 9) + words(25, 1) + words(30, 8)), ", ".join(words(25, 1)[:9]), "only FOUR words here! é",
         " ".join(words(25, 1)[3:16] * 3), None, "", "!?", " ".join(words(40_000, 5) + words(12, 3)),
         "nearly only four words there", " ".join(words(25, 1)[3:16] * 3)]


def test_passages_equal_plain_python(spark):
    docs = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(TEXTS)], DOCS)
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    wanted = sorted((i % 9, *plain(t, ITEMS)) for i, t in enumerate(TEXTS))
    # In one block, and in blocks of a few windows that take several passes.
    for most in (1000, 20):
        found = decontamination.find_passages(docs, benchmark, max_windows=most)
        assert found.columns == ["doc_id", "text", "n_words", "hit_words", "found_items"]
        assert sorted((r.doc_id, r.n_words, list(r.hit_words), list(r.found_items)) for r in found.collect()) == wanted


def test_passages_are_cut_and_copies_of_items_go(spark):
    item = " ".join(words(25, 1))
    docs = spark.createDataFrame([(1, f"Before, it all.\n{item}! After  it all, {'more ' * 30}", "a"), (2, f"see {item}", "b"),
                                  (3, None, None), (4, "", None), (5, "clean  text", "c")], DOCS)
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    kept = decontamination.remove_passages(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_words) for r in kept.collect()} == {
        1: (f"Before, it all.\n! After  it all, {'more ' * 30}", "a"), 3: (None, None), 4: ("", None), 5: ("clean  text", "c")}


def test_empty_tables_have_no_passages(spark):
    docs = spark.createDataFrame([(1, "a b c", None)], DOCS)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert [r.hit_words for r in decontamination.find_passages(docs, benchmark).collect()] == [[]]
    assert decontamination.find_passages(docs.limit(0), benchmark).count() == 0
