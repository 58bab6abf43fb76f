"""How far the sources of each language differ in their vocabulary.

For every pair of sources the divergence is summed over the language's whole
vocabulary, exactly. Each source keeps one bitmap of term ids per count: the
terms that two sources hold 3 and 7 times are the AND of two bitmaps, and the
number of its bits multiplies the one value that such terms share. Terms that a
source lacks are the complement of its bitmaps.

Terms are dealt to parts by hash. Within a part they are numbered by frequency, so
that the 64 terms of a bitmap word have similar counts and a source needs few
bitmaps for them.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordlys.llm.common import durable
from nordlys.sources.io import read_table

# Terms of a part, and distinct terms that a task counts before it hands them on.
TERMS_PER_PART = 1024
COUNTED_TERMS = 500_000
# Pairs of bitmap words compared at once.
WORD_PAIRS = 2_000_000
SCALE = 10 ** 9

# Bytes of a term keep their value, A-Z in lower case; all others separate terms.
_TERM_BYTES = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def term_counts(docs: DataFrame, text: str = "text", group: str = "lang", part: str = "source") -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and the documents
    that hold it. A row without a term marks each (lang, source) that occurs.

    Terms are runs of ASCII letters and characters beyond ASCII. NULL counts as ''.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in seen.items():
                n = len(terms) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), n), pa.repeat(pa.scalar(source, pa.string()), n),
                     pa.array([None, *terms], pa.binary()).cast(pa.string()), pa.array([0, *terms.values()], pa.int64()),
                     pa.array([0, *map(held[lang, source].__getitem__, terms)], pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            seen.clear(), held.clear()

        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang, source, body in zip(langs, sources, batch.column(2).cast(pa.binary()).to_pylist()):
                terms = body.translate(_TERM_BYTES).split()
                seen[lang, source].update(terms)
                held[lang, source].update(set(terms))
            if sum(map(len, seen.values())) > COUNTED_TERMS:
                yield from counted()
        yield from counted()

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
               for c, n in ((group, "lang"), (part, "source"), (text, "text"))]
    partial = docs.select(*columns).mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    # All rows of a term meet in one partition, which serves every later step by term.
    return (partial.repartition("lang", "term").groupBy("lang", "source", "term")
                   .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def kept_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """The terms found in at least ``min_docs`` documents of their language, with the
    language's ``total`` and ``leads`` on one row of each. Markers stay."""
    of_term = Window.partitionBy("lang", "term")
    return (counts.select("lang", "source", "term", "n", F.sum("docs").over(of_term).alias("_docs"),
                          F.sum("n").over(of_term).alias("total"),
                          (F.row_number().over(of_term.orderBy("source")) == 1).alias("leads"))
                  .where((F.col("_docs") >= min_docs) | F.col("term").isNull()).drop("_docs"))


def rates(counts: np.ndarray, words: np.ndarray, vocabulary: int) -> np.ndarray:
    """Smoothed share of each count in ``words`` occurrences, in billionths from 1 up.
    Python integers keep it exact for counts of any size."""
    levels = np.array([1 + SCALE * (int(c) + 2) // max(int(w) + 2 * vocabulary, 1) for c, w in zip(counts, words)])
    return levels.astype("int64")


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def joint_distances(member: np.ndarray, term: np.ndarray, count: np.ndarray, terms: int,
                    words: np.ndarray, vocabulary: int) -> np.ndarray:
    """Matrix of summed distances between all members (sources) over ``terms`` terms.

    Row i says that ``member[i]`` holds ``term[i]`` ``count[i]`` > 0 times.
    """
    members = len(words)
    levels = pd.DataFrame({"word": term // 64, "member": member, "count": count,
                           "bits": np.left_shift(np.uint64(1), (term % 64).astype("uint64"))})
    levels = levels.groupby(["word", "member", "count"], as_index=False)["bits"].sum()
    total = np.zeros(members * members, "int64")
    absent = rates(np.zeros(members), words, vocabulary)
    for word in range(math.ceil(terms / 64)):
        own = levels[levels["word"] == word]
        here, bits = own["member"].to_numpy(), own["bits"].to_numpy("uint64")
        full = np.uint64((1 << min(64, terms - 64 * word)) - 1)
        held = np.zeros(members, "uint64")
        np.bitwise_or.at(held, here, bits)
        # The complement holds the terms that a member lacks.
        who = np.concatenate([here, np.arange(members)])
        bits = np.concatenate([bits, full & ~held])
        rate = np.concatenate([rates(own["count"].to_numpy(), words[here], vocabulary), absent])
        step = max(1, WORD_PAIRS // len(who))
        for first in range(0, len(who), step):
            both = bits[first:first + step, None] & bits[None, :]
            a, b = np.nonzero(both)
            value = np.bitwise_count(both[a, b]).astype("int64") * distance(rate[first + a], rate[b])
            np.add.at(total, who[first + a] * members + who[b], value)
    return total.reshape(members, members)


def source_divergence(docs: DataFrame, text: str = "text", group: str = "lang", part: str = "source",
                      min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language with each other and with the language.

    Returns ``lang, source, part, item, value, rank``. Rows of part ``pair`` give the
    divergence from every other source ``item``; rows of part ``term`` the
    ``top_terms`` terms that the source uses most beyond the language as a whole.
    Ranks go by value, ties by item.

    Only terms in at least ``min_docs`` documents of the language count. NULL texts,
    languages and sources count as ''. A language without such terms has pairs of
    value 0, a source without text is compared like any other, repeated rows count
    each time, and no documents give no rows.
    """
    kept = durable(kept_terms(term_counts(docs, text, group, part), min_docs))
    parts = math.ceil(kept.where("leads and term is not null").count() / TERMS_PER_PART) or 1
    vocabulary = kept.groupBy("lang").agg(F.count_if(F.col("leads") & F.col("term").isNotNull()).alias("vocabulary"),
                                          F.sum("n").alias("lang_words"))
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("words")).join(vocabulary, "lang")
    # Every part learns of all sources, also of those that hold none of its terms.
    every_part = sources.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    part_of = F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("part")
    rows = (kept.where("term is not null and n > 0").select("lang", "source", "term", "n", "total", part_of)
                .unionByName(every_part, allowMissingColumns=True))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        about = rows[rows["term"].isna()].sort_values("source")
        names, words = about["source"].to_numpy(), about["words"].to_numpy("int64")
        size, lang_words = int(about["vocabulary"].iloc[0]), int(about["lang_words"].iloc[0])
        found = rows[rows["term"].notna()].sort_values(["total", "term"])
        term, terms = pd.factorize(found["term"])
        member, count = np.searchsorted(names, found["source"].to_numpy()), found["n"].to_numpy("int64")
        pairs = joint_distances(member, term, count, len(terms), words, size)
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        result = [pd.DataFrame({"source": names[a], "part": "pair", "item": names[b], "value": pairs[a, b]})]
        if len(found):
            p = rates(count, words[member], size)
            q = rates(found["total"].to_numpy(), np.full(len(found), lang_words), size)
            above = pd.DataFrame({"source": names[member], "part": "term", "item": found["term"].to_numpy(),
                                  "value": distance(p, q)})[p > q]
            result.append(above.sort_values(["value", "item"], ascending=[False, True])
                               .groupby("source").head(top_terms))
        return pd.concat(result).assign(lang=about["lang"].iloc[0])

    compared = durable(rows.groupBy("lang", "part").applyInPandas(
        compare, "lang string, source string, part string, item string, value bigint"))
    keys = ["lang", "source", "part"]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("value").desc(), "item")).alias("rank")
    columns = [*keys, "item", "value", rank]
    pairs = compared.where("part = 'pair'").groupBy(*keys, "item").agg(F.sum("value").alias("value"))
    terms = compared.where("part = 'term'").select(*columns).where(F.col("rank") <= top_terms)
    return pairs.select(*columns).unionByName(terms)


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence between the sources of the documents, by language."""
    return source_divergence(read_table(spark, root, "documents"))
