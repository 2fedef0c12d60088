"""Quality rules for documents: text measures and lines that a site repeats.

A document fails on its own if it is too short or repeats itself.  Beyond that,
lines are compared across documents: a line that a large share of one site's
different texts hold is boilerplate.  Such lines are removed, and a document of which
little is left is rejected.  Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.common import WHITE_SPACE, carried, pinned, size_checked

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Share of a site's different texts that may hold the same line.
MAX_SHARE_PER_LINE = 0.05
#: Different texts that a line needs to be frequent on a small site.
MIN_TEXTS_PER_LINE = 5
#: Share of a document's characters that must remain without frequent lines.
MIN_REMAINING_SHARE = 0.2
#: Frequent lines up to which they are sent to every task.
MOST_SENT_LINES = 200_000
SYMBOLS = "#*$%&|<>"

_WORDS = r"array_remove(split(translate(coalesce(text, ''), '\t\n\u000b\u000c\r', '     '), ' '), '')"
#: Hashes of all windows of eight words.
_WINDOWS = """transform(array(transform(words, w -> xxhash64(w))), h -> if(size(h) < 8, array(),
    transform(sequence(1, greatest(size(h) - 7, 1)), i -> xxhash64(slice(h, i, 8)))))[0]"""
#: Words in windows whose hash occurs twice or more: neighbours in hash order that agree give
#: the places, and each place adds the words that the one before it doesn't cover.
_REPEATED = """transform(array({windows}), found -> if(size(array_distinct(found)) = size(found), 0L,
    transform(array(array_sort(transform(found, (x, i) -> struct(x as hash, i as place)))), sorted ->
      aggregate(
        array_sort(array_distinct(flatten(zip_with(sorted, slice(sorted, 2, size(sorted)), (a, b) ->
            if(a.hash <=> b.hash, array(a.place, b.place), cast(array() as array<int>)))))),
        named_struct('last', -8, 'total', 0L),
        (s, place) -> named_struct('last', place, 'total', s.total + least(8, place - s.last)),
        s -> s.total))[0]))[0]"""


def _lines(text: str) -> Column:
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
                    lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``.

    Words are separated by ASCII white space; NULL counts as an empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.translate(text, WHITE_SPACE, "")
    # The words are bound once as a lambda variable; a column would be computed for each use.
    counted = F.expr(f"""transform(array({_WORDS}), words -> named_struct(
        'n_words', cast(size(words) as bigint),
        'n_repeat_words', {_REPEATED.format(windows=_WINDOWS)}))[0]""")
    lines = F.transform(F.array(_lines("text")), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
    return (docs.withColumn("measured_words", counted)
            .withColumn("n_words", F.col("measured_words.n_words"))
            .withColumn("word_chars", F.length(bare).cast("bigint"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"))
            .withColumn("n_dup_lines", lines.cast("bigint"))
            .withColumn("n_repeat_words", F.col("measured_words.n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .drop("measured_words"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(WHITE_SPACE))))


def frequent_lines(docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE_PER_LINE,
                   min_texts: int = MIN_TEXTS_PER_LINE) -> DataFrame:
    """Keys of the lines that many texts of one host hold, as ``(host, line)``.

    A line, without regard to case and surrounding white space, is frequent if
    at least ``min_texts`` different texts of its host hold it and these are
    more than ``max_share`` of the host's texts.  Copies of a text count once,
    so a text isn't rejected for being copied often.  Documents without a host
    are compared with each other.
    """
    keyed = docs.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                        F.xxhash64("text").alias("text_key"), "text")
    sizes = pinned(keyed.where(F.btrim("text", F.lit(WHITE_SPACE)) != "").select("host", "text_key").distinct()
                   .groupBy("host").agg(F.count(F.lit(1)).alias("host_texts")))
    lines = keyed.select("host", "text_key", F.explode(F.array_distinct(
        F.transform(_lines("text"), _line_key))).alias("line")).distinct()
    return (lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts"))
            .where(F.col("texts") >= min_texts).join(size_checked(sizes), "host")
            .where(F.col("texts") > max_share * F.col("host_texts")).select("host", "line"))


def _without_lines(text: str, keys: str) -> Column:
    """The text without the lines whose key is in ``keys``, how many these are, and their characters."""
    marked = F.transform(F.split(text, "\n"), lambda x: F.struct(
        x.alias("line"), ((F.btrim(x, F.lit(WHITE_SPACE)) != "") & F.array_contains(keys, _line_key(x))).alias("goes")))
    return F.transform(F.array(marked), lambda m: F.struct(
        F.array_join(F.transform(F.filter(m, lambda x: ~x.goes), lambda x: x.line), "\n").alias("text"),
        F.size(F.filter(m, lambda x: x.goes)).alias("lines"),
        F.aggregate(F.filter(m, lambda x: x.goes), F.lit(0).cast("bigint"), lambda total, x:
                    total + F.length(F.btrim(x.line, F.lit(WHITE_SPACE)))).alias("chars")))[0]


_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without their host's frequent lines, with measures and the verdict ``kept``.

    The measures are those of the whole text; ``n_frequent_lines`` and
    ``frequent_chars`` say what was removed from ``text``.  Columns with these
    names are replaced.  Blank lines stay.  NULL and empty texts fail.
    """
    measured = measures(docs.select(carried(docs), "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")))
    found = pinned(frequent_lines(docs, host))
    by_host = found.groupBy("host").agg(F.collect_set("line").alias("frequent"))
    few = found.limit(MOST_SENT_LINES + 1).count() <= MOST_SENT_LINES
    added = [*_MEASURES, "n_frequent_lines", "frequent_chars", "kept"]
    chars = F.coalesce(F.length("text"), F.lit(0))
    return (measured.join(F.broadcast(by_host) if few else by_host.hint("merge"), "host", "left")
            .withColumn("left", F.when(F.col("frequent").isNotNull(), _without_lines("text", "frequent")))
            .withColumn("n_frequent_lines", F.coalesce("left.lines", F.lit(0)))
            .withColumn("frequent_chars", F.coalesce("left.chars", F.lit(0)))
            .withColumn("kept", ~F.col("base_failed") & (
                chars - F.col("frequent_chars") >= MIN_REMAINING_SHARE * chars))
            .withColumn("text", F.coalesce("left.text", "text"))
            .select(*[(F.col("text") if c == "text" else F.col("doc")[c]).alias(c)
                      for c in docs.columns if c not in added], *added))
