"""Clashing column names, empty tables, repeated rows and long texts, for every operator on documents."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from roomledger.llm import (decontamination, divergence, embeddings, language, licenses, line_spread, packing, quality,
                            secrets, simhash, spelling, toxicity)

#: Names that operators use for columns of their own.
CLASHING = ["frequent_chars", "boilerplate_keys", "secret_places", "secrets_found", "text_key", "doc", "host", "line", "fp",
            "n_words", "kept", "found", "score", "held_out", "places", "left_text", "component_id", "row", "term"]
DOCS = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)


def table(spark, rows):
    return spark.createDataFrame([(*row, *["own"] * len(CLASHING)) for row in rows], DOCS)


def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def benchmark(spark):
    return spark.createDataFrame([(1, "five words of an item")], "item_id bigint, text string")


def labels(spark):
    return spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id bigint, toxic int")


#: Operators that return one row for each document.
OPERATORS = {
    "toxicity": lambda spark, docs: toxicity.toxicity_scores(docs, labels(spark)),
    "groups": lambda spark, docs: simhash.near_duplicate_groups(docs),
    "quality": lambda spark, docs: quality.judge(docs),
    "secrets": lambda spark, docs: secrets.redact(docs),
    "boilerplate": lambda spark, docs: line_spread.remove_boilerplate(docs),
    "licenses": lambda spark, docs: licenses.scan(docs),
    "packing": lambda spark, docs: packing.pack(docs, tokenizer()),
    "passages": lambda spark, docs: decontamination.find_passages(docs, benchmark(spark)),
    "clean passages": lambda spark, docs: decontamination.remove_passages(docs, benchmark(spark)),
    "languages": lambda spark, docs: docs.select(
        "doc_id", language.language_column(language.learn(docs))("text").alias("found")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_documents_with_clashing_columns(spark, name):
    text = "password = xk7!mn2.q\nhome news sport\nunder the MIT License"
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (2, None, None, None), (3, "", "en", "b"), (3, "", "en", "b"),
            (4, " \n", "en", "b"), (5, "word " * 900, "en", "c")]
    found = OPERATORS[name](spark, table(spark, rows)).collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 2, 3, 3, 4, 5]
    # Repeated rows have equal results.
    same = [r for r in found if r.doc_id == 1]
    if name != "packing":
        assert same[0] == same[1]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables(spark, name):
    assert OPERATORS[name](spark, table(spark, [])).count() == 0


def test_word_tables_with_clashing_columns(spark):
    docs = table(spark, [(i, "colour colour color", "en", f"s{i % 2}") for i in range(4)])
    assert {r.word: r.n for r in spelling.spelling_variants(docs).collect()} == {"colour": 8, "color": 4}
    assert {(r.source, r.item, r.value) for r in divergence.source_divergence(docs).where("part = 'pair'").collect()} == {
        ("s0", "s1", 0), ("s1", "s0", 0)}


def test_empty_and_repeated_vectors(spark):
    rows = [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x"), (2, [2.0, 4.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, node string")
    assert sorted(map(tuple, embeddings.near_duplicate_groups(vectors).collect())) == [
        (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)]
    assert embeddings.near_duplicate_groups(vectors.limit(0)).count() == 0


def test_slices_of_long_texts_count_like_whole_ones(monkeypatch):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcé .,\n1", k=rng.randint(1, 60))) for _ in range(300)]
    letters = language._letters()
    whole = [language.ngram_counts(t, letters) for t in texts]
    monkeypatch.setattr(language, "_SLICE_CHARS", 7)
    for text, counts in zip(texts, whole):
        assert np.array_equal(language.ngram_counts(text, letters), counts), text


def test_packed_ids_equal_plain_tokenizing(spark):
    import zlib

    from tokenizers import Tokenizer
    texts = ["two  spaces\n  and\ttabs   x's <|endoftext|> y", "a<|endoftext|>b", None, "", "Words, words.\nAnd more: words!",
             "é 日本　x \n\n end ", "long word " * 1500]
    rows = packing.pack(table(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]), tokenizer()).collect()
    plain = Tokenizer.from_file(tokenizer())
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
