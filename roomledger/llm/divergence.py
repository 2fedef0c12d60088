"""How much the sources of a language differ in the words they use.

Every source of a language is compared with each other one, and with the
language as a whole, by the divergence of their smoothed term shares.  The
value of a pair depends only on how often both sources use a term, so terms are
not compared one by one: for each source and count, a bitmap marks the terms
that the source uses just so often.  The AND of two bitmaps and its number of
bits say how many terms share a pair of counts, and the divergence of that pair
is multiplied by it.  Terms that a source lacks are the complement of its
bitmaps.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.llm.common import pinned, size_checked

#: Documents of a language that must hold a term.
MIN_DOCUMENTS = 3
#: What the shares of a source's terms add up to, about.
WHOLE = 1_000_000_000
#: Ranks up to which the terms that stand out in a source are listed.
MAX_TERM_RANK = 200
#: Terms whose bitmaps are compared in one group, and cells of a comparison held at a time.
_TERMS_TOGETHER, _CELLS = 1 << 15, 1 << 21
#: Different terms that a task counts before it passes their counts on.
_COUNTED = 500_000
#: Everything but ASCII letters and non-ASCII bytes separates terms.
_SEPARATORS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Terms in lower case (A-Z only) as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SEPARATORS).lower().split()


def _emit(counts: dict[tuple, Counter], holding: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
    for (lang, source), terms in counts.items():
        names, documents = list(terms), holding[lang, source]
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(lang, pa.string()), len(names)), pa.repeat(pa.scalar(source, pa.string()), len(names)),
             pa.array(names, pa.binary()).cast(pa.string()), pa.array([terms[t] for t in names], pa.int64()),
             pa.array([documents[t] for t in names], pa.int64())], ["lang", "source", "term", "n", "documents"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, holding, size = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in range(3))):
            terms, group = terms_of(text.as_py()), (lang.as_py(), source.as_py())
            size -= len(counts[group])
            counts[group].update(terms)
            holding[group].update(set(terms))
            size += len(counts[group])
            if size >= _COUNTED:
                yield from _emit(counts, holding)
                counts, holding, size = defaultdict(Counter), defaultdict(Counter), 0
    yield from _emit(counts, holding)


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Terms in enough documents of a language: ``lang, term, total, places``.

    ``places`` has the ``source`` and count ``n`` for each source that uses the
    term, ``total`` the count over all of them.
    """
    # One shuffle serves both sums, as each term's rows stay together.
    counted = docs.select("lang", "source", "text").mapInArrow(
        _count, "lang string, source string, term string, n bigint, documents bigint").repartition("lang", "term")
    return (counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"),
                                         F.collect_list(F.struct("source", "n")).alias("places"))
            .where(F.col("documents") >= min_documents).select("lang", "term", "total", "places"))


def _share(count: str, size: str) -> Column:
    """Smoothed share of a term, at least 1; decimals keep it exact for any count."""
    return F.expr(f"1 + cast({WHOLE} as decimal(10,0)) * cast({count} + 1 as decimal(19,0)) div cast({size} as decimal(19,0))")


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def bitmaps(terms: np.ndarray, sources: np.ndarray, counts: np.ndarray, n_terms: int, n_sources: int) -> list[np.ndarray]:
    """Which terms each source uses how often: ``word, source, count, bits`` arrays, sorted by word.

    A word covers 64 terms.  A count of 0 marks the terms that the source doesn't use.
    """
    order = np.lexsort((counts, sources, terms // 64))
    word, source, count = terms[order] // 64, sources[order], counts[order]
    bit = np.uint64(1) << (terms[order] % 64).astype(np.uint64)
    new = np.flatnonzero(np.diff(word, prepend=-1) | np.diff(source, prepend=-1) | np.diff(count, prepend=-1))
    bits = np.bitwise_or.reduceat(bit, new) if len(new) else bit
    word, source, count = word[new], source[new], count[new]
    absent = np.full((-(-n_terms // 64), n_sources), ~np.uint64(0))
    absent[-1] >>= np.uint64(-n_terms % 64)
    np.bitwise_and.at(absent, (word, source), ~bits)
    at_word, at_source = np.nonzero(absent)
    word = np.concatenate([word, at_word])
    order = np.argsort(word, kind="stable")
    return [word[order], np.concatenate([source, at_source])[order],
            np.concatenate([count, np.zeros(len(at_word), np.int64)])[order],
            np.concatenate([bits, absent[at_word, at_source]])[order]]


def joint_values(word: np.ndarray, source: np.ndarray, share: np.ndarray, bits: np.ndarray, n_sources: int) -> np.ndarray:
    """Divergence of every ordered pair of sources, summed over all terms of the bitmaps."""
    values = np.zeros(n_sources * n_sources, dtype=np.int64)
    edges = np.flatnonzero(np.diff(word, prepend=-1, append=-1))
    for start, end in zip(edges, edges[1:]):
        step = max(1, _CELLS // (end - start))
        for first in range(start, end, step):
            rows = bits[first:min(first + step, end), None]
            i, j = np.divmod(np.flatnonzero(rows & bits[start:end]), end - start)
            i, j = i + first, j + start
            p, q = share[i], share[j]
            cells = np.bitwise_count(bits[i] & bits[j]).astype(np.int64)
            np.add.at(values, source[i] * n_sources + source[j], (p - q) * (p - q) // q * cells)
    return values.reshape(n_sources, n_sources)


def _compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Values of all pairs of a language's sources over some of its terms."""
    names, sizes = groups["source"].combine_chunks(), groups["size"].to_pylist()
    n, values = len(names), np.zeros((len(names), len(names)), dtype=np.int64)
    if len(terms):
        # Terms used about equally often share a word, so that few bitmaps cover it.
        terms = terms.sort_by([("total", "descending")])
        places = terms["places"].combine_chunks()
        used = places.flatten()
        word, source, count, bits = bitmaps(
            np.repeat(np.arange(len(terms)), pc.list_value_length(places).to_numpy()),
            pc.index_in(used.field("source"), value_set=names).to_numpy().astype(np.int64),
            used.field("n").to_numpy(), len(terms), n)
        # Numbers of any size, so that no product overflows.
        share = np.array([1 + WHOLE * (c + 1) // sizes[s] for c, s in zip(count.tolist(), source.tolist())], np.int64)
        values = joint_values(word, source, share, bits, n)
    i, j = np.divmod(np.arange(n * n), n)
    return pa.table({"lang": pa.repeat(groups["lang"][0], n * n), "source": names.take(i), "item": names.take(j),
                     "value": values.ravel()})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, max_rank: int = MAX_TERM_RANK) -> DataFrame:
    """How sources differ from each other and from their language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has every other source of the language as an item, part
    ``term`` the terms that the source uses more than its language does, up to
    ``max_rank``.  Larger values come first, equal ones in the order of their
    items.  NULL texts, languages and sources count as empty text; a source
    without terms is compared, too, and a language without terms has values of 0.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = pinned(kept_terms(docs, min_documents))
    used = kept.select("lang", "term", "total", F.explode("places").alias("place")).select("lang", "term", "total", "place.*")
    langs = pinned(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_total")))
    groups = pinned(docs.select("lang", "source").distinct()
                    .join(used.groupBy("lang", "source").agg(F.sum("n").alias("uses")), ["lang", "source"], "left")
                    .join(langs, "lang", "left")
                    .select("lang", "source", (F.coalesce("uses", F.lit(0)) + F.col("terms")).alias("size"),
                            (F.col("lang_total") + F.col("terms")).alias("lang_size"),
                            F.ceil(F.col("terms") / _TERMS_TOGETHER).cast("int").alias("parts")))

    standing_out = (used.join(size_checked(groups), ["lang", "source"])
                    .select("lang", "source", F.col("term").alias("item"), _share("n", "size").alias("p"),
                            _share("total", "lang_size").alias("q"))
                    .where("p > q").select("lang", "source", "item", _divergence("p", "q").alias("value")))
    parts = groups.select("lang", "parts").distinct()
    left = kept.join(size_checked(parts), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("parts")).cast("int").alias("part"), "total", "places")
    right = groups.where("parts > 0").select(
        "lang", "source", "size", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    values = (left.groupBy("lang", "part").cogroup(right.groupBy("lang", "part"))
              .applyInArrow(_compare, "lang string, source string, item string, value bigint")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source <> item").join(values, ["lang", "source", "item"], "left")
             .select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(*columns)
            .unionByName(standing_out.withColumn("rank", rank).where(F.col("rank") <= max_rank)
                         .withColumn("part", F.lit("term")).select(*columns)))
