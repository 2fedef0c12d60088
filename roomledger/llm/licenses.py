"""License notices in texts by diagonal voting.

All rolling three-word hashes of the documents are joined with the places where
license templates have them.  Matches of one template with the same offset
between text and template lie on a diagonal; each votes for it.  Neighbouring
diagonals, which inserted or missing words cause, are merged, and a span counts
if it covers most of its template and names the same variant of the license:
one word tells "Attribution" from "Attribution-NonCommercial".
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.common import pinned

#: Phrases whose words name a license wherever they stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences and usual notices of public licenses, by label.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mit", "Released under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("all-rights-reserved", "All rights reserved"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU Affero General Public License as published by the Free Software Foundation"),
    ("agpl", "GNU Affero General Public License"),
    ("agpl", "AGPL-3.0"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the "
             "GNU Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("lgpl", "LGPL-3.0"),
    ("lgpl", "LGPL-2.1"),
    *((f"cc-by-{code}", f"{start}-{variant}") for code, long in (
        ("nc", "NonCommercial"), ("sa", "ShareAlike"), ("nd", "NoDerivatives"), ("nd", "NoDerivs"),
        ("nc-sa", "NonCommercial-ShareAlike"), ("nc-nd", "NonCommercial-NoDerivatives"),
        ("nc-nd", "NonCommercial-NoDerivs"))
      for start, variant in (("CC BY", code), ("Creative Commons Attribution", long))),
)
#: Words that tell variants of a license apart.
VARIANTS = {b"affero": "affero", b"lesser": "lesser", b"library": "lesser",
            b"nc": "nc", b"noncommercial": "nc", b"commercial": "nc", b"sa": "sa", b"sharealike": "sa", b"alike": "sa",
            b"nd": "nd", b"noderivatives": "nd", b"noderivs": "nd", b"derivatives": "nd", b"derivs": "nd"}
#: Those that belong to the word before them, so that a name doesn't end there.
_SUFFIXES = {b"nc", b"noncommercial", b"sa", b"sharealike", b"nd", b"noderivatives", b"noderivs"}
GRAM_WORDS = 3
#: Diagonals at most this many words apart belong to one span.
MAX_SHIFT = 3
#: Share of a template's hashes that a span must hold.
MIN_COVERAGE = 0.7
#: Everything but ASCII letters and digits and non-ASCII bytes separates words.
_SEPARATORS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_FOUND = ("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:array<string>,"
          "grams:array<struct<place:bigint,gram:bigint>>,variants:array<struct<place:bigint,name:string>>>")


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z only) as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SEPARATORS).lower().split()


def gram_hashes(words: list[bytes]) -> np.ndarray:
    """Hashes of all runs of ``GRAM_WORDS`` words."""
    hashes = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    places = max(0, len(words) - GRAM_WORDS + 1)
    mixed = np.zeros(places, dtype=np.uint64)
    for k in range(GRAM_WORDS):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + places]
    return mixed.view(np.int64)


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> tuple[list[int], set[str]]:
    """Where the phrases' words stand together, and the labels of those found."""
    line, places, labels = b" " + b" ".join(words) + b" ", [], set()
    for phrase, label in phrases.items():
        wanted, at, counted, word = f" {phrase} ".encode(), -1, 0, 0
        while (at := line.find(wanted, at + 1)) >= 0:
            word += line.count(b" ", counted, at)
            counted = at
            places.append(word)
            labels.add(label)
    return places, labels


def variant_places(words: list[bytes]) -> list[dict]:
    """Where the ``VARIANTS`` are named; a suffix has the place of the word before it."""
    return [{"place": i - (word in _SUFFIXES), "name": VARIANTS[word]}
            for i, word in enumerate(words) if word in VARIANTS]


def template_places(spark: SparkSession) -> DataFrame:
    """``(gram, template, label, template_place, template_grams, template_variants)``; as large as the templates."""
    rows = []
    for number, (label, text) in enumerate(TEMPLATES):
        words = words_of(text)
        grams, variants = gram_hashes(words).tolist(), ",".join(sorted({x["name"] for x in variant_places(words)}))
        rows += [(gram, number, label, place, len(grams), variants) for place, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram bigint, template int, label string, template_place bigint, "
                                       "template_grams int, template_variants string")


def scan(docs: DataFrame) -> DataFrame:
    """Licenses of every document.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: the places of the ``PHRASES``, their labels, those with
    the labels of the templates found, and the best coverage (1 for a phrase).
    NULL and empty texts have no words and no labels.
    """
    wanted = np.unique(np.concatenate([gram_hashes(words_of(text)) for _, text in TEMPLATES]))

    @F.pandas_udf(_FOUND)
    def look(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words = words_of(text)
                places, labels = phrase_places(words, PHRASES)
                grams = gram_hashes(words)
                # Hashes that no template has would find no partner in the join.
                hits = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, grams), len(wanted) - 1)] == grams)
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                             sorted(labels), [{"place": int(i), "gram": int(grams[i])} for i in hits],
                             variant_places(words) if len(hits) else []))
            frame = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "grams",
                                                "variants"])
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    seen = pinned(docs.select("doc_id", F.xxhash64("text").alias("text_key"), look("text").alias("f"))
                  .select("doc_id", "text_key", "f.*"))
    variants = (seen.where(F.size("variants") > 0)
                .groupBy("text_key").agg(F.first("variants").alias("variants")))
    spans = found_spans(seen.select("text_key", F.explode("grams").alias("g"))
                        .select("text_key", "g.*").distinct(), variants)
    voted = spans.groupBy("text_key").agg(F.collect_set("label").alias("voted"), F.max("coverage").alias("coverage"))
    none = F.array().cast("array<string>")
    return (seen.join(voted, "text_key", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                    F.array_join("base_labels", ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("base_labels", F.coalesce("voted", none))), ",")
                    .alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("coverage", F.lit(0.0))).alias("score")))


def found_spans(grams: DataFrame, variants: DataFrame) -> DataFrame:
    """Template spans in texts: ``text_key, label, first_place, last_place, coverage``.

    ``grams`` has the distinct ``(text_key, place, gram)``, ``variants`` one row
    for each text that names some: ``(text_key, variants)``.
    """
    votes = (grams.join(F.broadcast(template_places(grams.sparkSession)), "gram")
             .groupBy("text_key", "template", "label", "template_grams", "template_variants",
                      (F.col("place") - F.col("template_place")).alias("diagonal"))
             .agg(F.count(F.lit(1)).alias("votes"), F.min("place").alias("first_place"),
                  F.max("place").alias("last_place")))
    along = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT, F.lit(True))
    merged = (votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
              .groupBy("text_key", "template", "label", "template_grams", "template_variants", "span")
              .agg(F.sum("votes").alias("votes"), F.min("first_place").alias("first_place"),
                   F.max("last_place").alias("last_place")))
    covering = (merged.withColumn("coverage", F.least(F.lit(1.0), F.col("votes") / F.col("template_grams")))
                .where(F.col("coverage") >= MIN_COVERAGE))
    inside = F.filter("variants", lambda x: x.place.between(
        F.col("first_place"), F.col("last_place") + GRAM_WORDS - 1))
    named = F.array_join(F.array_sort(F.array_distinct(F.transform(inside, lambda x: x["name"]))), ",")
    return (covering.join(variants, "text_key", "left")
            .where(F.coalesce(named, F.lit("")) == F.col("template_variants"))
            .select("text_key", "label", "first_place", "last_place", "coverage"))
