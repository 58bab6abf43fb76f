from __future__ import annotations

import random

import xxhash
from llm.rows import DOCUMENTS, odd_rows, prose
from hypothesis import given, settings
from hypothesis import strategies as st

from nordlys.llm import near_duplicates as nd


def plain_fingerprint(text: str | None) -> int:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    words = [w for w in text.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], radius: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprint_matches_a_plain_count():
    for text in [None, "", " \n", "One", "one TWO", "a b c", "Ä ä A a b\tc\x0bd e f", prose(1, 500)]:
        assert nd.fingerprint(text) == plain_fingerprint(text)


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 60), st.integers(0, 4), st.integers(2, 64))
def test_tree_finds_the_same_groups_as_all_pairs(seed, count, radius, spread):
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    prints = list({centre ^ sum(1 << rng.randrange(spread) for _ in range(rng.randrange(5)))
                   & 0xFFFFFFFFFFFFFFFF for _ in range(count)})
    assert nd.tree_groups(prints, radius) == plain_groups(prints, radius)


def test_groups_of_documents_match_all_pairs(spark, monkeypatch):
    # A tiny shard limit sends the dense groups through finer shards.
    monkeypatch.setattr(nd, "TREE_LIMIT", 8)
    base, rows = prose(7, 300).split(" "), []
    for i in range(60):
        words = list(base) if i % 2 else prose(i, 200).split(" ")
        if i % 4 == 1:
            words[i] = "changed"
        rows.append((100 - i, " ".join(words), "en", "a", 1))
    rows += odd_rows()
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, DOCUMENTS)).collect()
    prints = [plain_fingerprint(r[1]) for r in rows]
    distinct = sorted(set(prints))
    groups = dict(zip(distinct, plain_groups(distinct, 3)))
    first = {}
    for row, fp in zip(rows, prints):
        if row[0] is not None:
            first[groups[fp]] = min(row[0], first.get(groups[fp], row[0]))
    want = [(r[0], f"{fp:016x}", first.get(groups[fp])) for r, fp in zip(rows, prints)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert len(set(groups.values())) < len(distinct)


def test_long_chains_end_in_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").union(
        spark.createDataFrame([(1000, 1001), (5, 5)], "a bigint, b bigint"))
    roots = {r["node"]: r["root"] for r in nd.connected_components(links).collect()}
    assert len({roots[n] for n in range(301)}) == 1
    assert roots[1000] == roots[1001] != roots[0]


def test_one_document_of_each_group_stays(odd_docs):
    kept = nd.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    # NULL and blank texts are one group; repeated rows are another.
    assert sorted(str(r["doc_id"]) for r in rows) == ["901", "903", "904", "905", "905", "906", "None"]
    assert {r["key"] for r in rows} == {"own key"}


def test_empty_table(make_docs):
    assert nd.near_duplicate_groups(make_docs([])).collect() == []
    assert nd.keep_one_per_group(make_docs([])).collect() == []
