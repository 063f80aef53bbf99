"""How the sources of each language differ in their words.

A translation table lowers letters and blanks everything else in one pass over the bytes of a text, and a counter per
document gives frequencies. Only words that occur are counted and shuffled: what the many words that a source lacks add
to a sum follows from their number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volforge.llm.tables import read, stored
from volforge.llm.words import ALPHANUMERIC, LOWER, word_lists

#: A-Z as a-z, and a space for every ASCII character that is no letter.
TO_TERMS = bytes(np.where(ALPHANUMERIC & ~((np.arange(256) >= 48) & (np.arange(256) < 58)), LOWER, 32).astype(np.uint8))

#: Counted words that a task holds before it passes them on.
HELD_TERMS = 500_000

GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each term occurs in each language and source, and in how many documents: ``n`` and ``docs``.

    ``docs`` has the columns text, lang and source without nulls. Terms are summed in the tasks before they are shuffled.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def totals() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, documents) in groups.items():
                columns = [[lang] * len(times), [source] * len(times), [term.decode() for term in times], [*times.values()], [documents[term] for term in times]]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)], [*GROUP, "term", "n", "docs"])
            groups.clear()

        for batch in batches:
            for text, lang, source in zip(*batch.columns):
                document: Counter = Counter()
                for words in word_lists(text.as_buffer().to_pybytes(), TO_TERMS):
                    document.update(words)
                times, documents = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                times.update(document)
                documents.update(document.keys())
                if len(document) + sum(len(times) for times, _ in groups.values()) > HELD_TERMS:
                    yield from totals()
        yield from totals()

    found = docs.select("text", *GROUP).mapInArrow(counted, "lang string, source string, term string, n long, docs long")
    # Dealt by language and term at once, rows stay where they are for this sum and for those over all sources.
    return found.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column | str, total: str, terms: str = "terms") -> Column:
    """Share of a term in billionths, plus one; every term counts once more than it occurs. Decimals keep the product exact."""
    n = (F.col(n) if isinstance(n, str) else n).cast("decimal(19,0)")
    return F.call_function("div", (n + 1) * F.lit(1_000_000_000).cast("decimal(10,0)"), (F.col(total) + F.col(terms)).cast("decimal(19,0)")) + 1


def gap(p: Column | str, q: Column | str) -> Column:
    """The squared difference of two shares over the second, rounded down."""
    p, q = (F.col(x) if isinstance(x, str) else x for x in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def common_term_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms of two sources add to the value of the pair beyond what each source's own terms add.

    A row has the language and the lists of sources that hold a term, of their shares ``p`` and of their shares ``rest``
    of a term that they lack. Sums are kept for each pair of sources.
    """
    sums: Counter = Counter()
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            part = batch.filter(pa.array(langs == lang))
            lists = part.column(1)
            term = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            names, source = np.unique(np.array(lists.flatten().to_pylist(), object), return_inverse=True)
            p, rest = (part.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3))
            for a, name in enumerate(names):
                own = np.zeros((2, len(lists)), np.int64)
                own[:, term[source == a]] = p[source == a], rest[source == a]
                shared = np.flatnonzero((own[0][term] > 0) & (source != a))
                (pa_, a0), pb, b0 = own[:, term[shared]], p[shared], rest[shared]
                value = lambda x, y: (x - y) ** 2 // y
                total = np.zeros(len(names), np.int64)
                np.add.at(total, source[shared], value(pa_, pb) - value(pa_, b0) - value(a0, pb) + value(a0, b0))
                for b in np.unique(source[shared]):
                    sums[lang, name, names[b]] += int(total[b])
    lang, source, item = zip(*sums) if sums else ([], [], [])
    yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in (lang, source, item)), pa.array([*sums.values()], pa.int64())], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """What sets each source of a language apart: from each other source (part ``pair``) and by its terms (part ``term``).

    ``docs`` needs the columns text, lang and source; nulls count as empty texts and names, other columns are ignored.
    Terms in fewer than ``least_docs`` documents of a language are left out. ``value`` is the chi-square distance in
    billionths between the shares of all terms, or what one term adds to the distance between the source and its
    language; terms are listed if the source has them more often than its language, the ``top_terms`` greatest of each
    source. ``rank`` counts from 1, equal values by name. A source without terms takes part with even shares. The
    result has a row for every two sources of a language, so it is meant for sources in the thousands at most.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", *GROUP)])
    in_lang = Window.partitionBy("lang", "term")
    counted = term_counts(docs).withColumns({"in_docs": F.sum("docs").over(in_lang), "lang_n": F.sum("n").over(in_lang)})
    kept = stored(counted.where(F.col("in_docs") >= least_docs).select(*GROUP, "term", "n", "lang_n"), "term-counts")

    # One row per language and source.
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = docs.select(*GROUP).distinct().join(kept.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left").join(langs, "lang", "left")
    groups = totals.select(*GROUP, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")])
    groups = stored(groups.withColumn("rest", F.when(F.col("terms") > 0, share(F.lit(0), "total"))), "term-groups")

    shares = stored(kept.join(groups, GROUP).select(*GROUP, "term", share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"), "rest"), "term-shares")
    terms = shares.where("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), gap("p", "q").alias("value"))

    # The sum over all terms of a pair starts as if both sources lacked every term. A source's own terms correct it,
    # counted by their share, as if the other source lacked them; terms that both have correct it once more.
    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("other"), "terms")
    couples = groups.drop("terms").join(other, "lang").where("source <> item")
    pairs = couples.select(*GROUP, "item", F.coalesce(gap("rest", "other") * F.col("terms"), F.lit(0)).alias("value"))
    own = shares.groupBy(*GROUP, "rest", "p").agg(F.count("*").alias("times")).join(other.drop("terms"), "lang").where("source <> item")
    ahead = own.select(*GROUP, "item", (F.col("times") * (gap("p", "other") - gap("rest", "other"))).alias("value"))
    behind = own.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("times") * (gap("other", "p") - gap("other", "rest"))).alias("value"))
    lists = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "rest")).alias("of")).where(F.size("of") > 1)
    common = lists.select("lang", "of.source", "of.p", "of.rest").mapInArrow(common_term_sums, "lang string, source string, item string, value long")
    pairs = pairs.unionByName(ahead).unionByName(behind).unionByName(common).groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))

    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")).alias("rank")
    listed = pairs.select(*GROUP, F.lit("pair").alias("part"), "item", "value", rank)
    return listed.unionByName(terms.select("*", rank).where(F.col("rank") <= top_terms))


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ, over all documents."""
    return source_divergence(read(spark, tables_dir, "documents"))
