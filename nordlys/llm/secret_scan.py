"""Secrets in texts, found through a trigram index.

Most rules can only match where certain three-letter sequences stand. Those
are derived from each rule's regular expression as an OR over alternatives of
trigrams that must all occur. The index lists, for every trigram that some
rule asks for, the documents that contain it; intersecting these lists leaves
few candidates, and only they are searched with the expression itself. Rules
without mandatory trigrams search every text. Everything runs as built-in SQL
functions; only the rules themselves are analysed in Python, when the plan is
built.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as parts
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.llm.common import document_key, let
from nordlys.sources.io import read_table

_GAP = "\0"
_MOST_ALTERNATIVES = 64
# Trigrams asked for per alternative, and letters from common to rare.
_ASKED = 2
_COMMON_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
_SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"
_PLACED = "array<struct<start:int,order:int,kind:string,end:int,fits:boolean>>"


@dataclass(frozen=True)
class Rule:
    """``pattern`` must hold for Java and Python alike. A match counts when
    group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # Shorter runs can be skipped at once: a run always matches as a whole.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,})"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_api", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _joined(left: set[str], right: set[str]) -> set[str]:
    if len(left) * len(right) > _MOST_ALTERNATIVES:
        right = {_GAP}  # any text may follow: fewer trigrams, still no miss
    return {a + b for a in left for b in right}


def _texts(items: Sequence) -> set[str]:
    """Texts that a parsed expression can match, with gaps for unknown parts."""
    found = {""}
    for kind, value in items:
        if kind is parts.LITERAL:
            step = {chr(value).lower()}
        elif kind is parts.IN and all(k is parts.LITERAL for k, _ in value):
            step = {chr(v).lower() for _, v in value}
        elif kind is parts.SUBPATTERN:
            step = _texts(value[-1])
        elif kind is parts.BRANCH:
            step = set().union(*map(_texts, value[1]))
        elif kind in (parts.MAX_REPEAT, parts.MIN_REPEAT):
            least, most, inner = value
            if (least, most) == (0, 1):
                step = {""} | _texts(inner)
            else:
                step = {t + _GAP for t in _texts(inner)} if least else {_GAP}
        else:
            step = {_GAP}
        found = _joined(found, step)
    return found


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Alternatives of lower-case trigrams; every match contains all trigrams of
    one of them. Empty when some match may contain none."""
    options = {frozenset(piece[i:i + 3] for piece in text.split(_GAP) for i in range(len(piece) - 2))
               for text in _texts(regex_parser.parse(pattern))}
    if frozenset() in options:
        return set()
    return {o for o in options if not any(other < o for other in options)}


def index_query(pattern: str) -> set[frozenset[str]]:
    """``trigram_query`` with the rarest trigrams of each alternative only. That keeps
    the index small; it can add candidates but misses none."""
    rarity = lambda gram: (sum(_COMMON_LETTERS.find(c) % 99 for c in gram), gram)
    return {frozenset(sorted(grams, key=rarity, reverse=True)[:_ASKED]) for grams in trigram_query(pattern)}


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (trigram, key) of ``docs`` (key, text) for the given trigrams."""
    held = let(F.lower("text"), lambda text: F.array_compact(F.array(*[
        F.when(F.contains(text, F.lit(g)), F.lit(g)) for g in trigrams])))
    return docs.select("key", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(key, rules): which rules may match which documents, by intersecting the
    postings of each alternative's trigrams."""
    asked = [(rule.kind, number, gram, len(grams)) for rule in rules
             for number, grams in enumerate(sorted(map(sorted, index_query(rule.pattern))))
             for gram in grams]
    query = index.sparkSession.createDataFrame(asked, "kind string, option int, trigram string, needed int")
    # Repeated rows count repeatedly, which can only add a candidate.
    return (index.join(query, "trigram").groupBy("key", "kind", "option", "needed").count()
            .where("count >= needed").groupBy("key").agg(F.collect_set("kind").alias("rules")))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches of a rule as (start, order, kind, end),
    counted in code points; matches that are too short are dropped."""
    every = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))

    def place(matches: Column, values: Column, before: Column) -> Column:
        def extend(done: Column, i: Column) -> Column:
            start = F.coalesce(F.get(done, i - 1)["end"], F.lit(0)) + F.length(F.get(before, i))
            return F.concat(done, F.array(F.struct(
                start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                (start + F.length(F.get(matches, i))).alias("end"),
                (F.length(F.get(values, i)) >= rule.least).alias("fits"))))

        return F.when(F.size(matches) > 0, F.aggregate(
            F.sequence(F.lit(0), F.size(matches) - 1), F.array().cast(_PLACED), extend))

    placed = let(every(0), lambda m: let(every(rule.group) if rule.group else m, lambda v: let(
        F.split(text, rule.pattern, -1), lambda b: place(m, v, b))))
    kept = F.filter(F.coalesce(placed, F.array().cast(_PLACED)), lambda s: s["fits"])
    return F.transform(kept, lambda s: F.struct(s["start"], s["order"], s["kind"], s["end"]))


def span_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """(key, secrets) for every row of ``docs``.

    ``secrets`` lists (start, order, kind, end) by start, then by the order of
    ``rules``. NULL texts hold none; repeated rows get equal results.
    """
    keyed = docs.select(document_key(id_col, text_col).alias("key"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    queries = {rule.kind: index_query(rule.pattern) for rule in rules}
    trigrams = sorted({gram for query in queries.values() for grams in query for gram in grams})
    likely = candidates(trigram_index(keyed, trigrams), rules)
    found = [spans(F.col("text"), rule, n) if not queries[rule.kind] else
             F.when(F.array_contains("rules", rule.kind), spans(F.col("text"), rule, n))
             .otherwise(F.array().cast(_SPANS)) for n, rule in enumerate(rules)]
    return (keyed.join(likely, "key", "left")
            .withColumn("rules", F.coalesce("rules", F.array().cast("array<string>")))
            .select("key", F.array_sort(F.concat(*found)).alias("secrets")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and places of the three general kinds,
    and the places of all kinds."""
    secrets = find_secrets(read_table(spark, root, "documents")).withColumn(
        "general", F.filter("secrets", lambda s: s["order"] < 3))
    count = lambda kind: F.size(F.filter("general", lambda s: s["kind"] == kind)).cast("bigint")
    return secrets.select(
        F.col("key.id").alias("doc_id"), *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(span_text(F.col("general")), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"))
