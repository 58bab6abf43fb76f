from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm.rows import odd_rows, prose

from nordlys.llm import sequence_packing as sp


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], sp.VOCABULARY_FILE))


def fewest(items, capacity):
    """The least number of sequences, by trying every placement."""
    best = len(items)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for at in {room: at for at, room in enumerate(rooms) if room >= items[i]}.values():
            place(i + 1, rooms[:at] + [rooms[at] - items[i]] + rooms[at + 1:])
        place(i + 1, rooms + [capacity - items[i]])

    place(0, [])
    return best


def test_plans_use_every_piece_once_and_few_sequences():
    rng = random.Random(1)
    for _ in range(150):
        items = sorted((rng.randint(1, 12) for _ in range(rng.randint(0, 11))), reverse=True)
        plan = sp.plan_sequences(Counter(items), 12)
        assert sum((Counter(p * n) for p, n in plan), Counter()) == Counter(items)
        assert all(sum(p) <= 12 and n > 0 for p, n in plan)
        assert sum(n for _, n in plan) <= fewest(items, 12) + (len(items) > 6)


def test_large_plans_waste_next_to_nothing():
    rng = random.Random(2)
    counts = Counter(min(2048, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(200_000))
    sequences = sum(n for _, n in sp.plan_sequences(counts))
    tokens = sum(length * n for length, n in counts.items())
    assert sequences <= 1.001 * tokens / 2048 + 1


@pytest.mark.parametrize("text", [
    "", " ", "a" * 3000, " \n\t  x  y \r\n\n", "I'm we'LL 's 12½ ٣٤ ̈é𝄞\U0010ffff", "a<|endoftext|> b<|endoftext|>",
    "\x00\x1c\x85​﻿　z", "日本語テキスト हिन्दी ภาษา", "x  y   z    \n\n  "])
def test_ids_are_those_of_the_tokenizers_library(reference, text):
    ours = sp.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], sp.VOCABULARY_FILE))
    assert list(ours.encode_to_numpy(text, allowed_special="all")) == reference.encode(text, add_special_tokens=False).ids


def test_pieces_fill_sequences_without_gaps(make_docs, reference):
    rows = [(i, prose(i, random.Random(i).choice([1, 30, 30, 400, 4000])), "en", "a", 1) for i in range(120)]
    rows += [(500 + i, prose(500, 60), "en", "a", 1) for i in range(300)] + odd_rows()
    docs = make_docs(rows).selectExpr("*", "'own' as length", "'own' as _group", "'own' as ids")
    pieces = sp.encode_pieces(docs, keep=("doc_id", "source"))
    placed = sp.pack_pieces(pieces).collect()

    sequences, documents = defaultdict(list), defaultdict(list)
    for r in placed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].append((r["piece"], r["start"], r["length"], bytes(r["ids"])))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(parts[-1]) <= 2048
    tokens = sum(r["length"] for r in placed)
    assert len(sequences) <= -(-tokens // 2048) + 1
    texts = defaultdict(list)
    for doc_id, text, *_ in rows:
        texts[doc_id].append(reference.encode(text or "", add_special_tokens=False).ids + [0])
    assert set(documents) == set(texts)
    for doc_id, (ids, *more) in texts.items():
        if not more:
            pieces = sorted(documents[doc_id])
            assert [p for p, *_ in pieces] == list(range(len(pieces)))
            assert b"".join(b for *_, b in pieces) == np.array(ids, "<u4").tobytes()
            assert all(n == 2048 for _, _, n, _ in pieces[1:]) and all(len(b) == 4 * n for _, _, n, b in pieces)
            assert [s for _, s, *_ in pieces] == [0, *np.cumsum([n for _, _, n, _ in pieces])[:-1]]
        else:
            assert sum(n for _, _, n, _ in documents[doc_id]) == sum(map(len, [ids, *more]))


def test_digests_of_written_documents(spark, tmp_path, make_docs, reference):
    make_docs([(1, "one two", "en", "a", 1), (2, None, None, None, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["length"], r["ids_crc32"]) for r in sp.packed_documents(spark, str(tmp_path)).collect()}
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    ids = reference.encode("one two", add_special_tokens=False).ids + [0]
    assert got == {1: (len(ids), crc(ids)), 2: (1, crc([0]))}


def test_no_documents(make_docs):
    assert sp.pack_pieces(sp.encode_pieces(make_docs([]))).collect() == []
