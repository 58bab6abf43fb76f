from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from conftest import data_root
from llm.rows import odd_rows, prose

from nordlys.llm import source_divergence as sd


def plain(rows, min_docs, top=10):
    """The same result, term by term."""
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in terms]
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        whole = sum((counts[lang, s] for s in sources), Counter())
        rate = lambda c: (lambda n: {t: 1 + 10**9 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept})(sum(c[t] for t in kept))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        rates = {s: rate(counts[lang, s]) for s in sources}
        q = rate(whole)
        for s in sources:
            pairs = [(-sum(f(rates[s][t], rates[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(-f(rates[s][t], q[t]), t) for t in kept if counts[lang, s][t] and rates[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(items)}
    return out


def test_equals_comparing_term_by_term(make_docs, monkeypatch):
    monkeypatch.setattr(sd, "TERMS_PER_PART", 7)
    monkeypatch.setattr(sd, "WORD_PAIRS", 50)
    rows = [(i, f"{prose(i, 5 + i % 40)} É{i % 7}ß Word{chr(65 + i % 9)} a-b_c", "en" if i % 4 else "de", f"s{i % 5}", 1)
            for i in range(90)]
    rows += [(100, "only once", "fi", "s1", 1), (101, None, "fi", "s2", 1), (102, None, "en", "silent", 1)] + odd_rows()
    got = sd.source_divergence(make_docs(rows), min_docs=3).collect()
    assert {tuple(r) for r in got} == plain(rows, 3) and len(got) == len(plain(rows, 3))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_documents(spark, scale):
    rows = spark.read.parquet(f"{data_root(scale)}/documents.parquet").select("doc_id", "text", "lang", "source").collect()
    got = sd.document_source_divergence(spark, data_root(scale)).collect()
    assert {tuple(r) for r in got} == plain(rows, 10) and len(got) == len(plain(rows, 10))


def test_clashing_columns_and_no_documents(odd_docs, make_docs):
    assert {tuple(r) for r in sd.source_divergence(odd_docs, min_docs=1).collect()} == plain(odd_rows(), 1)
    assert sd.source_divergence(make_docs([])).collect() == []


def test_counts_beyond_64_bits_stay_exact():
    count, words = 10 ** 18, 5 * 10 ** 18
    assert list(sd.rates([count], [words], 3)) == [1 + 10 ** 9 * (count + 2) // (words + 6)]
