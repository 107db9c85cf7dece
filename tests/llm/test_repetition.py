"""Runs, phrases and similar documents against plain re-computations on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from talentlake.llm import jaccard_join
from talentlake.llm.jaccard_join import similar_documents
from talentlake.llm.periodic_runs import find_runs, run_report
from talentlake.llm.phrases import mine_phrases
from talentlake.llm.scratch import Scratch


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ---- runs -------------------------------------------------------------------------------------

def plain_runs(w, least):
    found = {}
    for period in range(1, len(w) // 2 + 1):
        i = 0
        while i + period < len(w):
            j = i
            while j + period < len(w) and w[j] == w[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, 2 * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def looped_texts(count):
    rnd = random.Random(5)
    for _ in range(count):
        w = [chr(97 + rnd.randrange(rnd.choice([1, 2, 3, 30]))) for _ in range(rnd.randrange(90))]
        if w and rnd.random() < 0.6:
            begin, period = rnd.randrange(len(w)), rnd.randint(1, 20)
            for i in range(begin + period, len(w)):
                w[i] = w[i - period]
        yield rnd.choice([" ", "\n", " \t "]).join(w) + rnd.choice(["", " ", "\r\n"])


@pytest.mark.parametrize("least", [12, 4])
def test_runs_equal_a_plain_search(spark, least):
    texts = [None, "", "  ", *looped_texts(400), "ü ß " * 9, " ".join(["one"] * 5000)]
    got = {r.doc_id: r for r in find_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), least).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        runs = [(0, 5000, 1)] if len(w) == 5000 else plain_runs(w, least)
        dropped = {k for a, length, p in runs for k in range(a + p, a + length)}
        assert [tuple(r) for r in got[i].runs] == runs and got[i].n_words == len(w)
        assert got[i].collapsed == " ".join(x for k, x in enumerate(w) if k not in dropped)


def test_run_report(spark):
    rows = [(1, "x " + "a b " * 6 + "y " + "c " * 12), (1, "x"), (2, None)]
    first, short, none = sorted(run_report(spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", run_text())).collect(),
                                key=lambda r: (r.doc_id, -r.n_runs))
    # Both runs have 12 words: the first one counts.
    assert first[1:6] == (2, 1, 12, 2, 6000)
    assert first.runs_sha256 == hashlib.sha256(b"1,12,2\n14,12,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x a b y c").hexdigest()
    assert short[1:6] == none[1:6] == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def run_text():
    """A column that has the name of a result."""
    from pyspark.sql import functions as F
    return F.lit("other")


# ---- phrases ----------------------------------------------------------------------------------

def plain_phrases(rows, least, top):
    count, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            count.update((lang or "und", tuple(w[i:i + k])) for k in range(1, 6) for i in range(len(w) - k + 1))
    frequent = {k: n for k, n in count.items() if n >= least and len(k[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and n >= count[lang, p[i:j]]}
    ranked = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            parts = [(count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            ranked[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return sorted((lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for lang, found in ranked.items()
                  for i, (score, a, p, left, right) in enumerate(sorted(found)[:top]))


def test_phrases_equal_plain_counts(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["en", "de", None]), "".join(
        rnd.choice(["New York", "of the", "a", "b", "c", "ß", "in the end of"]) + rnd.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "])
        for _ in range(rnd.randrange(60)))) for _ in range(300)] + [("en", None), ("en", ""), ("xx", " . "), ("one", "w")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "'x' as phrase")
    for least, top in ((20, 1000), (100, 7)):
        assert sorted(map(tuple, mine_phrases(docs, Scratch(spark, "t-phrases"), least, top=top).collect())) == plain_phrases(rows, least, top)


def test_phrases_of_an_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string"), Scratch(spark, "t-phrases")).count() == 0


# ---- similar documents ------------------------------------------------------------------------

def plain_classes(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = words(lowered(text))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()
    least = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and least[a] != least[b]:
                low, high = sorted((least[a], least[b]))
                least = {i: low if x == high else x for i, x in least.items()}
    return sorted((i, len(sets[i]), least[i]) for i in sets)


def letters():
    """Copies of a few texts with some words changed: many pairs lie near the limit."""
    rnd = random.Random(11)
    bases = [[f"w{rnd.randrange(400)}" for _ in range(size)] for size in (3, 40, 60, 60, 120)]
    texts = [None, "", " ", "one", "One", "two words"]
    for k in range(250):
        w = list(bases[k % len(bases)])
        for _ in range(rnd.randrange(6)):
            w[rnd.randrange(len(w))] = f"x{rnd.randrange(50)}"
        texts.append(" ".join(w[:len(w) - rnd.choice([0, 0, 0, 2, 9])]))
    return list(enumerate(texts))


@pytest.mark.parametrize("tile", [1 << 20, 1500])
def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE", tile)
    rows = letters()
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string").selectExpr("*", "'x' as part", "1 as n_shingles")
    got = sorted(map(tuple, similar_documents(docs, Scratch(spark, "t-jaccard"), 4, 85).collect()))
    plain = plain_classes(rows, 4, 85)
    assert got == sorted(plain + plain[:9])


def test_classes_of_rows_without_ids_and_of_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, None), (3, "a b c d e f")], "doc_id long, text string")
    got = similar_documents(docs, Scratch(spark, "t-jaccard")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 2, 0), (3, 2, 3)]
    assert similar_documents(docs.limit(0), Scratch(spark, "t-jaccard")).count() == 0
