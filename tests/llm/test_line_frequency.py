from __future__ import annotations

import re
from collections import Counter

from llm.rows import DOCUMENTS, odd_rows, prose

from nordlys.llm import line_frequency as lf

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), n < 50 or 100 * len(covered) > 50 * n)


def test_counts_match_a_plain_reading(spark):
    texts = [r[1] for r in odd_rows()] + [
        "a b c a b c", "a a a a", "a b", "x\n\nx\n x\n#*$ %&|<>\n", "one two three four one two three " * 20,
        prose(5, 60) + " " + prose(5, 40), "é 𝄞 b\x0bc\x1cd"]
    rows = [(i, t, "en", "a", 1) for i, t in enumerate(texts)]
    got = {r["key"]["id"]: r for r in lf.quality_rules(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"],
                r["base_failed"]) == plain_counts(text), repr(text)[:80]


def test_boilerplate_goes_and_depleted_documents_are_rejected(spark):
    notice = "All rights reserved, see page 12 for the terms of use and the full licence text."
    menu = "\n".join(f"menu entry {w} with a few more words to fill the line" for w in prose(9, 8).split())
    rows = [(i, prose(i, 60).replace("\n", " ") + "\n" + notice.replace("12", str(i)), "en", "a", 0)
            for i in range(30)]
    rows += [(100 + i, menu + f"\nunique {i}", "en", "a", 0) for i in range(1)]
    rows += [(200 + i, prose(200 + i, 5) + "\n" + menu, "en", "a", 0) for i in range(30)]
    # Copies share every line, yet none of their lines is boilerplate.
    copied = prose(77, 90)
    rows += [(300 + i, copied, "en", "a", 0) for i in range(30)]
    # The same notice on another host is below the limit.
    rows += [(400, prose(400, 60).replace("\n", " ") + "\n" + notice, "en", "b", 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    kept = {r["doc_id"]: r for r in lf.keep_good_documents(docs, max_documents=10, min_left=0.2).collect()}
    assert set(kept) == {*range(30), *range(300, 330), 400}
    assert "rights" not in kept[3]["text"] and kept[3]["text"].startswith(prose(3, 60).split(" ")[0])
    assert kept[3]["n_chars"] == len(kept[3]["text"])
    assert kept[305]["text"] == copied and "rights" in kept[400]["text"]


def letters(i: int) -> str:
    return chr(97 + i // 26) + chr(97 + i % 26)


def distinct_words(name: str, count: int) -> str:
    return " ".join(name + letters(i) for i in range(count))


def test_long_menus_do_not_make_documents_copies(spark):
    menu = distinct_words("menu", 90).replace("menuba", "\nmenuba").replace("menuca", "\nmenuca")
    rows = [(i, menu + "\n" + distinct_words(f"own{letters(i)}", 12), "en", "a", 0) for i in range(60)]
    # Near copies: one page with another word replaced in each.
    page = distinct_words("page", 150).split()
    for i in range(60):
        words = [*page[:2 * i], f"edit{letters(i)}", *page[2 * i + 1:]]
        rows.append((100 + i, "\n".join(" ".join(words[k:k + 30]) for k in range(0, 150, 30)), "en", "a", 0))
    kept = lf.keep_good_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {r[0]: r[1] for r in rows[60:]}


def test_copies_do_not_shield_a_shared_footer(spark):
    footer = distinct_words("footer", 12)
    pages = [distinct_words(f"own{letters(i)}", 80) for i in range(30)] + [distinct_words("copied", 80)] * 70
    rows = [(i, f"{page}\n{footer}", "en", "a", 0) for i, page in enumerate(pages)]
    kept = lf.keep_good_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == dict(enumerate(pages))


def test_odd_rows_keep_their_columns(odd_docs, make_docs):
    kept = lf.keep_good_documents(odd_docs)
    assert kept.columns == odd_docs.columns
    # Repeated rows stay repeated; the very long text repeats its few words too often.
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["905", "905", "905", "None"]
    assert lf.quality_rules(odd_docs).count() == odd_docs.count()
    assert lf.keep_good_documents(make_docs([])).collect() == []


def test_runs_without_python(odd_docs):
    plan = lf.quality_rules(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
