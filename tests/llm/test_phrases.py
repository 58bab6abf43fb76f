from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import data_root
from llm.rows import odd_rows, prose
from pyspark.sql import functions as F

from nordlys.llm import phrases


def plain(rows, min_count, top=2000):
    """The same result from counting every phrase."""
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {q[i:i + k] for q, b in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                   if b >= found[q[i:i + k]]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])}
    return out


@pytest.mark.parametrize("chunk_words, filter_bits", [(4_000_000, 27), (300, 16)])
def test_equals_counting_every_phrase(make_docs, monkeypatch, chunk_words, filter_bits):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(phrases, "FILTER_BITS", filter_bits)
    rows = [(i, prose(i % 70, 80).replace("river", "New York,").replace("stone", "stone\tlamp é𝄞 Ünder"),
             "en" if i % 3 else None, "a", 1) for i in range(160)] + odd_rows()
    for top in (2000, 5):
        got = phrases.collocations(make_docs(rows), min_count=9, top=top).collect()
        assert {tuple(r) for r in got} == plain(rows, 9, top) and len(got) == len(plain(rows, 9, top))


def test_phrases_that_share_a_hash_are_counted_apart(make_docs, monkeypatch):
    """So few bits that many phrases share them with others."""
    monkeypatch.setattr(phrases, "HASH_BITS", 15)
    monkeypatch.setattr(phrases, "FILTER_BITS", 15)
    rows = [(i, prose(i % 70, 80), "en" if i % 3 else None, "a", 1) for i in range(160)]
    assert {tuple(r) for r in phrases.collocations(make_docs(rows), min_count=9).collect()} == plain(rows, 9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_documents(spark, scale):
    rows = spark.read.parquet(f"{data_root(scale)}/documents.parquet").select("doc_id", "text", "lang").collect()
    assert {tuple(r) for r in phrases.document_phrases(spark, data_root(scale)).collect()} == plain(rows, 100)


def test_scores_beyond_64_bits_are_exact(spark):
    a, left, right, n = 10 ** 14 + 7, 3 * 10 ** 15 + 1, 10 ** 16 + 3, 9 * 10 ** 17 + 5
    columns = [F.lit(v).cast("bigint") for v in (a, left, right, n)]
    assert spark.range(1).select(phrases.cohesion(*columns)).first()[0] == 1000 * a * n // (left * right)


def test_clashing_columns_and_no_documents(odd_docs, make_docs):
    assert {tuple(r) for r in phrases.collocations(odd_docs, min_count=2).collect()} == plain(odd_rows(), 2)
    assert phrases.collocations(make_docs([])).collect() == []


def test_only_frequent_phrases_are_sought(spark, make_docs):
    """Words spread unevenly over the texts: what is rare in the language stays out of the
    set, even if it is common in a part of the text."""
    rows = [(i, f"red fox {i}. rare bird {i}" if i < 40 else f"red fox {i}", "en", "a", 1) for i in range(160)]
    texts = make_docs(rows).select(F.lit(0).alias("part"), "text")
    none = np.zeros((1 << phrases.FILTER_BITS) // 8, "uint8")
    found = phrases.frequent_hashes(phrases.stored_chunks(texts), 100, none, 1, 1)
    assert int(np.unpackbits(found).sum()) == 2
