from __future__ import annotations

import os

import numpy as np
from conftest import data_root

from nordlys.llm import language_id as li


def test_held_out_documents_are_recognised(spark):
    root = data_root("sf0.01")
    truth = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "lang")
    rows = li.document_languages(spark, root).join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_gram_counts_do_not_depend_on_block_borders(monkeypatch):
    text = "Größe und Länge, 12 Straßen. " * 50
    whole = li.gram_counts(text)
    monkeypatch.setattr(li, "_BLOCK", 7)
    assert all((a == b).all() for a, b in zip(whole, li.gram_counts(text)))


def test_odd_rows(spark, odd_docs, make_docs):
    model = li.train(make_docs([(1, "the cat and the dog", "en", "a", 1), (2, "der hund und die katze", "de", "a", 1),
                                (3, None, "en", "a", 1), (4, "x", None, "a", 1)]))
    rows = li.predict_languages(odd_docs, model, keep=("doc_id", "text")).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] == "und") == (not letters)
    assert model.predict("12 !?") == ("und", 0.0) and model.predict("die katze")[0] == "de"
    nothing = li.train(make_docs([]))
    assert nothing.predict("text") == ("und", 0.0)
