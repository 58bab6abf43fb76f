from __future__ import annotations

import random
import re

from llm.rows import DOCUMENTS, odd_rows, prose

from nordlys.llm import personal_data as pd_

# All names, addresses and numbers below are made up for the tests.
PIECES = ["ann.lee@mail.example.com", "a@b.c@d.e", "x@y", "+1 (202) 555-0143", "+12", "10.0.0.1", "1.2.3.4.5.6.7.8",
          "999.1.1.1", "0010.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "41111111111111111111", "+4+49 30 12345678",
          "é𝄞", "12", "a@b.c.", "@b.c", "%@a-b.c-d.e", "7" * 30]


def plain_spans(text: str | None) -> list[tuple]:
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(k, *m.span()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m)]


def test_shapes_match_a_plain_search():
    rng = random.Random(1)
    texts = PIECES + ["".join(rng.choice(PIECES + [" ", " ", "\n", "a", "."]) for _ in range(30)) for _ in range(2000)]
    for text in texts:
        assert pd_.shaped_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for run in ("a" * 400_000, "1" * 400_000, "1." * 200_000, "a@" * 200_000, "+1" * 200_000,
                "ann@mail.example.com/7;" * 50_000, "ann@mail.example.com 7-" * 50_000):
        pd_.mentions(run, pd_.shaped_spans(run))


def test_context_reveals_other_identifiers(spark):
    rows = [(i, f"{prose(i, 20)} Customer number: {card} {prose(i + 1, 5)}", "en", "a", 1)
            for i, card in enumerate(["4111111111111111", "5500005555555559", "4012888888881881", "ann@mail.example.com"] * 3)]
    rows += [(50, f"{prose(50, 9)} customer number: (AB-99812-X), {prose(51, 9)}", "en", "a", 1),
             (51, f"in the year 20251 {prose(1, 9)}", "en", "a", 1)]
    # "In the" precedes known data a few times, but mostly ordinary words.
    rows += [(60 + i, f"in the {w}", "en", "a", 1) for i, w in enumerate(
        ["10.0.0.1", "10.0.0.2", "10.0.0.3", "10.0.0.4", *(prose(3, 40).split())])]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = {r["key"]["id"]: [tuple(s) for s in r["spans"]] for r in pd_.personal_data(docs).collect()}
    start = rows[12][1].index("AB-99812-X")
    assert found[50] == [(4, start, start + 10)]
    assert found[51] == []
    assert all(found[r[0]] == plain_spans(r[1]) for r in rows if r[0] != 50)
    masked = {r["doc_id"]: r for r in pd_.mask_personal_data(docs).collect()}
    assert "customer number: ([context])," in masked[50]["text"]
    assert masked[60]["text"] == "in the [ip]" and masked[60]["n_chars"] == 11
    assert masked[51]["text"] == rows[13][1]


def test_any_value_behind_a_trusted_label(spark):
    # Labels and identifiers are made up for the test.
    known = [f"{w} Phone: +1 202 555 01{i:02} {prose(i, 9)}" for i, w in enumerate(prose(1, 20).split())]
    values = ["202 555 0143", "22 33 44 55", "AB-123-XY", "fe80::1", "anna_k", "12345678"]
    texts = [f"{before}Phone: {v}, {prose(3, 9)}" for v in values for before in ("", "regards, ", "office ")]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in enumerate(known + texts)], DOCUMENTS)
    masked = {r["doc_id"]: r["text"] for r in pd_.mask_personal_data(docs).collect()}
    assert [masked[len(known) + i] for i in range(len(texts))] == [
        t.replace(v, "[context]") for t, v in zip(texts, [v for v in values for _ in range(3)])]


def test_plain_words_behind_a_label_stay(spark):
    known = [f"{prose(i, 9)} Phone: +1 202 555 01{i:02}" for i in range(40)]
    plain = [f"Phone: {w}" for w in ("please", "reception", "broken", "on-site", "e.g. later", "don't")]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in enumerate([*known, *plain, "Phone: 77 88 99"])], DOCUMENTS)
    masked = {r["doc_id"]: r["text"] for r in pd_.mask_personal_data(docs).collect()}
    assert [masked[40 + i] for i in range(7)] == [*plain, "Phone: [context]"]


def test_words_before_a_long_word_are_its_label():
    text = "my account number: " + "x/" * 500 + "4111111111111111" + "/y"
    seed = next(m for m in pd_.mentions(text, pd_.shaped_spans(text)) if m["seed"])
    short = "account number: 4111111111111111"
    assert seed == pd_.mentions(short, pd_.shaped_spans(short))[0]


def test_values_without_long_numbers_reveal_other_labels(spark):
    """Codes known from one label make another label trusted, which never stands
    before data of a known shape."""
    codes = [f"K{i}-{chr(65 + i)}" for i in range(8)]
    rows = [f"{prose(i, 9)} Client code: 4111111111111111" for i in range(40)]
    rows = [r.replace("4111111111111111", f"10.0.0.{i}") for i, r in enumerate(rows)]
    rows += [f"{prose(i, 9)} Client code: {c}" for i, c in enumerate(codes)]
    rows += [f"{prose(i, 8)} Member ref: {c}" for i, c in enumerate(codes)] + ["Member ref: Z9-Q"]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in enumerate(rows)], DOCUMENTS)
    masked = {r["doc_id"]: r["text"] for r in pd_.mask_personal_data(docs).collect()}
    assert masked[len(rows) - 1] == "Member ref: [context]"


def test_odd_rows(odd_docs, make_docs):
    masked = pd_.mask_personal_data(odd_docs)
    assert masked.columns == odd_docs.columns
    assert sorted(str(r["text"]) for r in masked.collect()) == sorted(str(r[1]) for r in odd_rows())
    assert pd_.personal_data(odd_docs).count() == odd_docs.count()
    assert pd_.personal_data(make_docs([])).collect() == []
