"""The text and embedding operators on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest

from roomledger.llm import (common, embeddings, language, licenses, line_spread, packing, pieces, quality,
                            secrets, simhash, toxicity)

DOCS = "doc_id bigint, text string, lang string, source string"


def words(n, seed, letters="abcdefgh"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in common.connected_components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 130)}}


def test_simhash_links_equal_all_pairs(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for base in prints[:8]:
        near = base
        for _ in range(12):
            near ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.append(near)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    low = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3:
                    low[a] = low[b] = min(low[a], low[b])
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fp bigint"))
    found = {r.node: r.component for r in common.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == low


def test_simhash_keeps_one_of_each_group(spark):
    text = " ".join(words(80, 1))
    docs = spark.createDataFrame([(3, text, None, "a"), (2, text.upper(), None, "b"), (2, text.upper(), None, "b"),
                                  (5, " ".join(words(80, 2)), None, "a"), (6, None, None, None), (7, "", None, "a")],
                                 DOCS)
    assert sorted(r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()) == [2, 5, 6]


def test_toxicity_learns_made_up_insults(spark):
    docs = [(i, " ".join(words(40, i) + (["zzorkel"] if i % 4 == 0 else [])), None, "a") for i in range(400)]
    docs += [(900, None, None, None), (901, "", None, "a")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    rows = toxicity.toxicity_scores(spark.createDataFrame(docs, DOCS), labels).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    right = [r.predicted == int(r.doc_id % 4 == 0) for r in rows if r.held_out and r.doc_id < 400]
    assert sum(right) / len(right) > 0.95


def test_languages_on_made_up_alphabets(spark):
    docs = spark.createDataFrame([(i, " ".join(words(30, i, "abcde" if i % 2 else "vwxyz")), "xa" if i % 2 else "xv", "a")
                                  for i in range(60)], DOCS)
    identify = language.language_column(language.learn(docs.where("doc_id < 40")))
    odd = spark.createDataFrame([(70, None, None, None), (71, "12 !?", None, None)], DOCS)
    got = {r.doc_id: r.found.lang for r in docs.union(odd).select("doc_id", identify("text").alias("found")).collect()}
    assert all(got[i] == ("xa" if i % 2 else "xv") for i in range(60)) and got[70] == got[71] == "und"


def test_rare_languages_keep_all_their_texts(spark):
    rare = spark.createDataFrame([(" ".join(words(30, i, "vwxyz")), "xv") for i in range(5)], "text string, lang string")
    common = spark.range(200_000).selectExpr("concat('abc ', id) as text", "'xa' as lang")
    alone, among = language.learn(rare), language.learn(common.union(rare))
    assert among.languages == ["xa", "xv"] and among.ranked[1].tolist() == alone.ranked[0].tolist()


def test_quality_measures_equal_plain_python(spark):
    base = words(30, 3)
    texts = [" ".join(base * 3), "a b\n\na b\n \t\nfifty # words", None, "", "f\x0bf\x0cf " * 20, " ".join(words(300, 4))]
    rows = quality.judge(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)).collect()
    for r in rows:
        own = (texts[r.doc_id] or "").encode().split()
        windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        marked = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(own), len(marked), sum(map(len, own)))
    assert {r.doc_id: r.n_dup_lines for r in rows}[1] == 1


def test_frequent_lines_depend_on_the_size_of_the_site(spark):
    menu, rare = " ".join(words(120, 901)), " ".join(words(120, 902))
    docs = []
    for site, pages in (("small", 40), ("large", 400)):
        for i in range(pages):
            line = menu if i % 10 == 0 else rare if i % 40 == 1 else " ".join(words(120, len(docs) + 1000))
            docs.append((len(docs), f"{line}\npage {i}", None, site))
    rows = quality.judge(spark.createDataFrame(docs + [(900, menu, None, "tiny")], DOCS)).collect()
    assert {r.doc_id for r in rows if not r.kept} == {d[0] for d in docs if menu in d[1] and d[3] == "large"}
    docs.append((1000, f"{menu}\nother", None, "small"))
    rows = quality.judge(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id for r in rows if not r.kept} == {d[0] for d in docs if menu in d[1]}


def test_repeated_frequent_lines_count_each_time(spark):
    menu = "home news sport weather travel contact"
    page = "\n".join(f"{post}\n{menu}" for post in words(20, 7))
    docs = [(i, f"{' '.join(words(60, i))}\n{menu}", None, "a") for i in range(20)]
    docs += [(100 + i, page, None, "a") for i in range(3)]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(docs, DOCS)).collect()}
    assert all(got[i].kept and got[i].frequent_chars == len(menu) for i in range(20))
    assert all(got[100 + i].frequent_chars == 20 * len(menu) and not got[100 + i].base_failed
               and not got[100 + i].kept for i in range(3))


def test_texts_lose_the_frequent_lines_of_their_site(spark):
    docs = [(i, f"{' '.join(words(60, i))}\n\n Home News \nend {i}", None, "a") for i in range(20)]
    docs += [(100, f"{' '.join(words(60, 100))}\nhome news", None, "b"), (101, None, None, "a"), (102, "", None, "a")]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(docs, DOCS)).collect()}
    assert all(got[i].text == f"{' '.join(words(60, i))}\n\nend {i}" for i in range(20))
    assert all((got[i].n_frequent_lines, got[i].frequent_chars, got[i].kept) == (1, 9, True) for i in range(20))
    assert got[100].text == docs[20][1] and (got[101].text, got[102].text) == (None, "")


def test_boilerplate_goes_and_copies_stay(spark):
    docs = [(i, f"{' '.join(words(30, i))}\nShare this page", None, f"s{i % 8}") for i in range(40)]
    copy = "\n".join(" ".join(words(9, 500 + k)) for k in range(4))
    docs += [(100 + i, copy, None, f"s{i}") for i in range(8)] + [(200, None, None, None), (201, "", None, "s1")]
    got = {r.doc_id: r for r in line_spread.remove_boilerplate(spark.createDataFrame(docs, DOCS)).collect()}
    assert len(got) == 50
    assert all(got[i].text == " ".join(words(30, i)) and got[i].n_removed_lines == 1 for i in range(40))
    assert all(got[100 + i].text == copy for i in range(8)) and got[200].text is None


def test_copies_and_short_pages_lose_known_boilerplate(spark):
    docs = [(i, f"{' '.join(words(30, i))}\nShare this page", None, f"s{i % 8}") for i in range(40)]
    copy = "\n".join(" ".join(words(9, 500 + k)) for k in range(4))
    docs += [(100 + i, f"{copy}\nShare this page", None, f"s{i}") for i in range(8)]
    docs += [(200, "Share this page\nshort", None, "s1"), (201, "share this page ", None, "s2")]
    got = {r.doc_id: r for r in line_spread.remove_boilerplate(spark.createDataFrame(docs, DOCS)).collect()}
    assert all(got[100 + i].text == copy and got[100 + i].n_removed_lines == 1 for i in range(8))
    assert (got[200].text, got[201].text, got[201].n_removed_lines) == ("short", "", 1)


def test_secrets_are_redacted(spark):
    # Credentials and card numbers made up for this test.
    docs = [(i, f"use password={random.Random(i).getrandbits(80):020x} now", None, "a") for i in range(20)]
    docs += [(100 + i, f"card {4000000000000000 + i * 7919} ok", None, "a") for i in range(20)] + [(200, None, None, None)]
    got = {r.doc_id: r.text for r in secrets.redact(spark.createDataFrame(docs, DOCS)).collect()}
    assert all(got[i] == "use password=[secret] now" for i in range(20))
    assert all(got[d[0]] == d[1] for d in docs[20:])


def test_every_key_of_a_text_is_a_candidate(spark):
    # Keys made up for this test.
    keys = [f"{random.Random(i).getrandbits(100):025x}" for i in range(12)]
    texts = [f"AWS_SECRET_ACCESS_KEY={keys[0]}", f"docs/configuration/settings password: {keys[1]}",
             f"{keys[2]} {keys[3]}", f'{{"token":"{keys[4]}","secret":"{keys[5]}"}}', "\n".join(keys[6:]), None, ""]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    found = {(r.doc_id, r.secret): r.assigned for r in secrets.find_candidates(docs).collect()}
    assert found == {(0, keys[0]): 1, (1, keys[1]): 1, (2, keys[2]): 0, (2, keys[3]): 0, (3, keys[4]): 1,
                     (3, keys[5]): 1, **{(4, k): 0 for k in keys[6:]}}
    hidden = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert not any(k in (text or "") for k in keys for text in hidden.values())


def test_assigned_passwords_are_hidden_where_they_stand(spark):
    # Passwords and card numbers made up for this test.
    texts = {"password = hunter2secret": "password = [secret]",
             "the pwd: a!b.c, the rest, a!b.c": "the pwd: [secret], the rest, a!b.c",
             '{"password":"it\'s \\"me\\"","user":"bob"}': '{"password":"[secret]","user":"bob"}',
             "token=ab1&password=cd!2; x": "token=[secret]&password=[secret]; x",
             "passphrase: 'four plain words here' and here": "passphrase: '[secret]' and here",
             "Password: sun. The sun rises": "Password: [secret]. The sun rises",
             "secret=xk7!mn2.q then xk7!mn2.q": "secret=[secret] then [secret]",
             "A password is needed; the secret garden": "A password is needed; the secret garden"}
    docs = [(i, t, None, "a") for i, t in enumerate(texts)]
    docs += [(100 + i, f"card {4000000000000000 + i * 7919} ok", None, "a") for i in range(20)]
    got = {r.doc_id: r.text for r in secrets.redact(spark.createDataFrame(docs, DOCS)).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
    assert all(got[d[0]] == d[1] for d in docs[len(texts):])


def test_licenses(spark):
    docs = [(1, "x Released under the MIT License. y", None, None), (2, "Licensed under CC BY-NC 4.0.", None, None),
            (3, None, None, None), (4, "All rights reserved", None, None)]
    got = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(docs, DOCS)).collect()}
    assert (got[1].labels, got[1].first_word, got[1].n_base) == ("mit", 4, 1)
    assert got[2].labels == "cc-by,cc-by-nc" and got[4].labels == "all-rights-reserved" and got[3].n_words == 0


def test_variants_of_a_license_are_told_apart(spark):
    notice = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
              "Public License as published by the Free Software Foundation, either version 3")
    wanted = {"under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
              "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
              "a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License": "cc-by-nc-sa",
              notice.format("program", "Affero "): "agpl", notice.format("library", "Lesser "): "lgpl",
              notice.format("program", ""): "gpl", "photo: CC BY-NC 4.0": "cc-by,cc-by-nc",
              "photo: CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa", "All rights reserved. Commercial use": "all-rights-reserved"}
    docs = [(i, text, None, None) for i, text in enumerate(wanted)]
    got = {r.doc_id: r.labels for r in licenses.scan(spark.createDataFrame(docs, DOCS)).collect()}
    assert [got[i] for i in range(len(docs))] == list(wanted.values())


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(300, 16))
    rows[100:200] = rows[:100] + 0.12 * rng.normal(size=(100, 16))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    got = {r.vec_id: r for r in embeddings.near_duplicate_groups(
        spark.createDataFrame(table, "vec_id bigint, embedding array<double>")).collect()}
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert [got[i].n_links for i in range(300)] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902))


@pytest.mark.parametrize("tile", [4096, 70])
def test_embedding_groups_equal_brute_force_near_the_threshold(spark, monkeypatch, tile):
    """Many pairs lie within the rounding error of 8-bit vectors, in one tile or across several."""
    monkeypatch.setattr(embeddings, "TILE_VECTORS", tile)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 24))
    rows = np.repeat(centres, 50, axis=0) + 0.33 * rng.normal(size=(300, 24))
    rows[250:260] = rows[0]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    cosine = unit @ unit.T
    assert (np.abs(cosine - 0.9) < 0.005).sum() > 500
    close = cosine >= 0.9
    low = np.arange(300)
    for _ in range(300):
        low = np.where(close, low[None, :], 300).min(axis=1)
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(700, [1.0, 2.0]), (701, [2.0, 4.0]), (702, None)]
    got = {r.vec_id: r for r in embeddings.near_duplicate_groups(
        spark.createDataFrame(table, "vec_id bigint, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(300)] == (close.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(300)] == low.tolist()
    assert [(got[i].n_links, got[i].component_id) for i in (700, 701, 702)] == [(1, 700), (1, 700), (0, 702)]


def test_toxicity_fit_needs_little_memory_beside_the_features():
    numbers = np.random.default_rng(1)
    present = [np.unique(numbers.integers(0, 4000, i % 1000)).astype(np.uint16) for i in range(4000)]
    toxic = np.array([float(7 in features) for features in present])
    tracemalloc.start()
    try:
        weights, _ = toxicity._logistic(present, toxic, np.ones(4000), passes=3)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert weights.argmax() == 7
    assert most < 16e6


def test_packing_is_gapless_and_tight(spark):
    path = tokenizer("byte_bpe_50k.json")
    docs = [(i, " ".join(words(random.Random(i).randint(0, 900), i)), None, None) for i in range(200)]
    rows = packing.pack(spark.createDataFrame(docs + [(500, None, None, None)], DOCS), path).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(bins) <= sum(r.length for r in rows) / 1024 * 1.05 + 1
    whole = packing.TokenIds(path)
    text = "two  spaces\n  and\ttabs   x's <|endoftext|> y"
    assert np.frombuffer(next(whole([text])), "<u4").tolist() == whole._tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_encodes_many_new_words_in_bounded_parts(monkeypatch):
    token_ids = packing.TokenIds(tokenizer("byte_bpe_50k.json"))
    text = " ".join(f"w{i:x}q" + "." * (i % 3 == 0) for i in range(40_000))
    plain = token_ids._tokenizer.encode(text, add_special_tokens=False).ids
    sizes, encode = [], token_ids._encode
    monkeypatch.setattr(token_ids, "_encode", lambda texts: sizes.append(sum(map(len, texts))) or encode(texts))
    assert np.frombuffer(next(token_ids([text])), "<u4").tolist() == plain
    assert max(sizes) < len(text) / 4


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor
    path = tokenizer("piece_bpe_32k.model")
    model, library = pieces.PieceModel(path), SentencePieceProcessor(model_file=path)
    texts = ["", "The  quick brown fox\n\tjumps", "naïve café 日本 🎉", "internationalization" * 60, "a" * 999,
             "inter internal international internationally " + "a" * 300, " ".join(words(3000, 5)),
             "   three  spaces \n\n \n  end ", "a\0b c", "\n", " \n "]
    for text, encoded in zip(texts, model.encode(texts), strict=True):
        ids = np.frombuffer(encoded, "<u4").tolist()
        assert ids == library.encode(text) and model.decode(ids) == text


def test_piece_columns_of_odd_texts(spark):
    path = tokenizer("piece_bpe_32k.model")
    texts = [None, "", " ", "one two  two", "日本\n🎉", "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = docs.select("doc_id", pieces.encode_column(path)("text").alias("encoded")).select(
        "doc_id", "encoded.*").withColumn("back", pieces.decode_column(path)("ids")).orderBy("doc_id").collect()
    assert [r.back for r in found] == [text or "" for text in texts]
    assert [bool(r.ids) for r in found] == [bool(text) for text in texts]
    assert all(r.round_trip for r in found)
