"""Spelling variants, URL verdicts and fill-in-the-middle texts against plain versions and on odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import infilling, queries, spelling, urls

# Made up for these tests: nulls, blanks, repeated rows, marks, long texts and clashing extra columns.
ODD = [(1, None), (2, ""), (3, "\n"), (4, "\n\n\n"), (5, "no line end"), (5, "no line end"), (None, "a\nb\nc"),
       (6, "holds <S> itself\nand more\n"), (7, "ends in <P\nS>\n<M\n<\n" * 3), (8, "é\nñ" * 90_000), (9, "x" * 200_000),
       (10, "Füße\r\nİ 日本語\n𝄞 music\n" * 4_000)]
EXTRA = "doc_id long, text string, n string, form int, key string, word string, cell int"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, "1", 2, "k", "w", 3) for r in ODD], EXTRA)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def plainly_cut(doc_id, text):
    """Output, form, number of lines and lengths of prefix and middle, by regular expression."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return text, "plain", len(lines), None, None
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(lines), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(lines), len(prefix), len(middle)


def check_cut(docs):
    made = infilling.fill_in_middle(docs).withColumn("back", infilling.restored("text", "form")).collect()
    found = Counter((r["doc_id"], r["text"], r["form"], r["n"], r["prefix_chars"], r["middle_chars"], r["back"]) for r in made)
    assert found == Counter((d, *plainly_cut(d, t), t or "") for d, t in docs.select("doc_id", "text").collect())


def test_middles_are_cut_at_lines_and_put_back(spark, root, odd):
    check_cut(queries.documents(spark, root))
    check_cut(odd)
    assert infilling.fill_in_middle(odd.limit(0)).count() == 0
    assert {r["form"] for r in infilling.fill_in_middle(odd, percent=0).collect()} == {"plain"}


def test_chunks_are_cut_alike_wherever_a_passage_stands():
    passage = "".join(f"{k * k} lines of a shared passage, {k}\n" for k in range(3_000)).encode()
    cut = lambda data: {data[a:b] for a, b in zip([0, *infilling.chunk_ends(data)], infilling.chunk_ends(data))}
    one, two = cut(b"x" * 999 + passage), cut(passage + b"more text")
    assert len(one & two) > 0.9 * len(one) > 90
    for data in (b"", b"a", b"a" * 70_000, passage):
        ends = infilling.chunk_ends(data)
        assert ends == sorted(set(ends)) and ends[-1:] == ([len(data)] if data else [])


def deletions(word):
    return {word[:k] + word[k + 1:] for k in range(len(word))}


def plain_variants(counts):
    """Form and number of near words, by comparing patterns with one letter masked or left out."""
    patterns = defaultdict(set)
    for word in counts:
        for k in range(len(word)):
            patterns[word[:k] + "*" + word[k + 1:]].add(word)
    found = {}
    for word, n in counts.items():
        near = {w for k in range(len(word)) for w in patterns[word[:k] + "*" + word[k + 1:]]} - {word}
        near |= deletions(word) & counts.keys()
        near |= {w for w in patterns_longer(word, counts)}
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        found[word] = (n, len(near), best if near and counts[best] >= 2 * n else None)
    return found


def patterns_longer(word, counts, cache={}):
    if cache.get("of") is not counts:
        cache.clear()
        cache["of"], cache["by"] = counts, defaultdict(set)
        for longer in counts:
            for shorter in deletions(longer):
                cache["by"][shorter].add(longer)
    return cache["by"][word]


def check_variants(runs, counts):
    expected = plain_variants(counts)
    rows = spelling.variants(runs).collect()
    assert {r["word"]: (r["n"], r["n_near"], r["form"]) for r in rows} == expected and len(rows) == len(expected)
    for r in rows:
        root = r["word"]
        while expected[root][2]:
            root = expected[root][2]
        assert r["root"] == root and r["form_n"] == (counts[r["form"]] if r["form"] else None)
    return rows


def words_in(texts):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-z\u00C0-\u00FF]+", t or ""))
    return {w: n for w, n in Counter(runs).items() if len(w) >= 5 and n >= 3}


def test_variants_equal_those_found_by_patterns(spark, root, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", 300)  # many cells even for few words
    docs = queries.documents(spark, root)
    rows = check_variants(spelling.runs(docs), words_in(r["text"] for r in docs.select("text").collect()))
    assert any(r["form"] for r in rows)


def test_variants_of_odd_words(spark, odd):
    # Made up: chains, ties, anagrams, repeated letters and a word of 30,000 letters.
    words = {"colour": 40, "color": 90, "colours": 9, "colxurs": 3, "tasted": 5, "testad": 5, "tasetd": 5, "aaaaa": 3, "aaaaaa": 6,
             "aaaaab": 12, "ÀÉÎÕÜ": 4, "àÉÎÕÜ": 8, "ß÷×ßß": 3, "a" * 30_000: 3, "a" * 30_001: 7, "twice": 2}
    rows = [(1, w, 9) for w, n in words.items() for _ in range(n)] + [(2, None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, word string, n int")
    check_variants(table, {w: n for w, n in words.items() if n >= 3})
    assert spelling.variants(table.limit(0)).count() == 0
    check_variants(spelling.runs(odd), words_in(t for _, t in ODD))


def test_hosts_paths_and_rules(spark):
    cases = {None: ("", ""), "": ("", ""), "no scheme/x": ("", ""), "HTTP://A.Example.ORG/En/1?x#y": ("a.example.org", "/En/1"),
             "http://b.com": ("b.com", ""), "http://b.com?u=http://c.org/": ("b.com", ""), "x://": ("", ""),
             "a\nb://C.com/de/\n3#z": ("c.com", "/de/\n3"), "http://bcom/de/": ("bcom", "/de/"), "http://É.com/fr/É": ("É.com", "/fr/É"),
             "https://example.org/en/10": ("example.org", "/en/10"), "https://www.example.org/es/": ("www.example.org", "/es/")}
    rules = {"HTTP://A.Example.ORG/En/1?x#y": "org/", "a\nb://C.com/de/\n3#z": "com/de/", "http://É.com/fr/É": "com/fr/",
             "https://example.org/en/10": "example.org/en/1", "https://www.example.org/es/": "example.org/es/"}
    pages = spark.createDataFrame([(k, u, "h", 1.0) for k, u in enumerate([*cases, *cases])], "page_id long, url string, host string, score double")
    model = urls.Model({"a": -1.0}, {}, -1.0)
    rows = urls.judge(pages, model, queries.URL_RULES).orderBy("page_id").collect()
    assert [(r["host"], r["path"]) for r in rows] == 2 * list(cases.values())
    assert [r["rule"] for r in rows] == 2 * [rules.get(u) for u in cases]
    verdicts = {name + start: verdict for verdict, name, start in queries.URL_RULES}
    assert [r["verdict"] for r in rows] == [verdicts.get(r["rule"], "allow") for r in rows]
    assert urls.judge(pages.limit(0), model, []).count() == 0


def test_names_are_split_and_unwanted_ones_blocked(spark):
    # Made-up texts and hosts.
    texts = spark.createDataFrame([("<p class=x>the free garden online casino win for the best tools</p>",)] * 5 + [(None,)], "html string")
    words = urls.common_words(texts, "html")
    assert "class" not in words
    splitter = urls.Splitter(words)
    assert splitter.tokens("freegarden.best-tools", "/Online/1") == ["free", "garden", "best", "tools", "/online"]
    hosts = [("www.casino-win.net", True)] * 8 + [("free-casino.net", True)] * 8 + [("garden-tools.net", False)] * 90 + [(None, None)]
    labelled = spark.createDataFrame([(h, "/en/", u) for h, u in hosts if h], "host string, path string, unwanted boolean")
    model = urls.train(labelled, words)
    asked = spark.createDataFrame([(1, "http://onlinecasinowin.net/en/5"), (2, "http://besttoolsgarden.net/en/5"), (3, None)], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in urls.judge(asked, model, []).collect()} == {1: "block", 2: "allow", 3: "allow"}
    nothing = urls.train(labelled.limit(0), {})
    assert {r["verdict"] for r in urls.judge(asked, nothing, []).collect()} == {"allow"}


def test_verdicts_on_pages(spark, sf01):
    pages = {r["page_id"]: r for r in queries.url_verdicts(spark, sf01).collect()}
    assert len(pages) == spark.read.parquet(f"{sf01}/pages.parquet").count()
    unruled = [r for r in pages.values() if not r["rule"]]
    alone = re.compile(rf"\b({'|'.join(urls.UNWANTED)})\b")
    wrong = sum((r["verdict"] == "block") != bool(alone.search(r["host"])) for r in unruled)
    assert wrong <= 0.02 * len(unruled)
