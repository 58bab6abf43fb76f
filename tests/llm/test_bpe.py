from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from llm.rows import DOCUMENTS, odd_rows
from tokenizers import Tokenizer

from nordlys.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_same_tokens_as_the_tokenizers_library(library):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdehinorstuéüßñ'-!?07.,") for _ in range(rng.randint(1, 25)))
             for _ in range(20_000)]
    texts = words + [" ".join(words[i:i + 50]) for i in range(0, 5000, 50)] + [
        "", "  \t\n", "<|endoftext|>a<b </w> x</w><|startoftext|> <|end", "ΑΣ ΟΔΟΣ. İstanbul \x1c\x85​",
        "é ́x 한국어 日本語 𝄞🙂‍↔️", "internationalization don't WE'LL 'S", "ab" * 4000, "!?" * 3000, "12 345"]
    encoder = bpe.load_encoder(PATH)
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        found = encoder.encode(text)
        assert ids(found) == want.ids, text[:80]
        assert encoder.decode(found).decode() == library.decode(want.ids, skip_special_tokens=False)


def test_documents(spark, odd_docs, library):
    got = bpe.encode_documents(odd_docs, PATH, digests=True).collect()
    want = []
    for row in odd_rows():
        tokens = library.encode(row[1] or "", add_special_tokens=False).ids
        text = library.decode(tokens, skip_special_tokens=False)
        want.append((row[0], len(tokens), hashlib.sha256(np.array(tokens, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    lists = bpe.encode_documents(odd_docs, PATH, keep=("doc_id",)).collect()
    assert all(len(r["ids"]) == r["n_tokens"] for r in lists)
    assert bpe.encode_documents(spark.createDataFrame([], DOCUMENTS), PATH).collect() == []
