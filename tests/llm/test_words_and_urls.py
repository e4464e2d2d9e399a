"""Spellings, lexical search and URL rules against brute force on small tables made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from wardflow.llm.search import rank_documents
from wardflow.llm.spelling import group_spellings
from wardflow.llm.urls import ALLOW, BLOCK, judge_urls, make_rules

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def spelling_texts() -> list:
    rng = random.Random(1)
    stems = ["".join(rng.choices("abñe", k=rng.randint(6, 9))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "x" * 3000, "x" * 3001]
    words = ["chainaa"] * 5 + ["chainac"] * 30 + ["chaincc"] * 200
    for stem in stems:
        words += [stem] * rng.choice((5, 9, 60, 400))
        for _ in range(4):
            at = rng.randrange(len(stem))
            words += [rng.choice((stem[:at] + stem[at + 1:], stem[:at] + "b" + stem[at:], stem[:at] + "é" + stem[at + 1:]))] * rng.randint(3, 30)
    rng.shuffle(words)
    texts = [" 7".join(words[i::40]).replace("ab", "aB") for i in range(40)]
    return texts + [None, "", "short Ñandú ÑANDÚES", texts[0], texts[0]]


def test_spellings_equal_a_comparison_of_all_words(spark):
    texts = spelling_texts()
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    rows = spark.createDataFrame([(t, "a", 1) for t in texts], "text string, word string, n int")
    got = group_spellings(rows).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((w, counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in counts), key=str)
    assert any(form[w] and form[form[w]] for w in counts)
    assert group_spellings(rows.limit(0)).count() == 0


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(80)] + ["É", "naïve", "你好"]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.randint(1, 60))) for _ in range(300)]
    documents = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, "-- ?"), (903, texts[0]), (903, texts[0]), (904, "W1 w1\tw2 " * 4000)]
    queries = [(1, "w1 W2, w3"), (2, " ".join(words)), (3, None), (4, "absent"), (5, "naïve—É w70"), (1, "w1 W2, w3"), (6, "w0")]
    terms = lambda text: [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    n_all, words_all = len(held), sum(c.total() for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    want = []
    for item, text in dict(queries).items():
        scored = []
        for i, count in held:
            length = 50 + 50 * count.total() * n_all // words_all
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * frequency[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * length))
                        for t in set(terms(text)) if t in count)
            scored += [(-score, i)] if score > 0 else []
        want += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:7])]
    documents = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, score int").repartition(5)
    queries = spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(map(tuple, rank_documents(documents, queries, k=7).collect())) == sorted(want)
    assert rank_documents(documents.limit(0), queries).count() == rank_documents(documents, queries.limit(0)).count() == 0


SITES = [("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("com/de/", BLOCK)]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("HTTP://WWW.Example.ORG/es/x?y", "www.example.org", "/es/x", "example.org/es/", BLOCK),
    ("http://example.org", "example.org", "", None, ALLOW),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("http://a.org?x=http://b.com/de/", "a.org", "", None, ALLOW),
    ("x://com/de/#top", "com", "/de/", "com/de/", BLOCK),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", BLOCK),
    ("http://x.net/a/login", "x.net", "/a/login", None, BLOCK),
    ("http://x.org/login", "x.org", "/login", "org/", ALLOW),
    ("http://x.net/img/1.gif", "x.net", "/img/1.gif", None, BLOCK),
    ("http://x.net/" + "a/" * 200_000, "x.net", "/" + "a/" * 200_000, None, ALLOW),
    (None, "", "", None, ALLOW), ("", "", "", None, ALLOW), ("no address", "", "", None, ALLOW),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "x")], "page_id long, url string, verdict string")
    rules = make_rules(spark, SITES, [("/login", BLOCK), ("/img/*.gif", BLOCK)])
    got = judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict").collect()
    assert list(map(tuple, got)) == [(1, host, path, rule, verdict)] * 2
    assert judge_urls(pages.limit(0), rules).count() == 0
