"""Corpus operators against plain re-computations on small tables with odd rows.

All texts are made up for these tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from talentlake.llm import (
    boosted_trees, chat_format, components, decontaminate, license_scan, near_dedup, quality_classifier,
    quality_rules, source_mix, substring_dedup, token_counts)
from talentlake.llm.scratch import Scratch

DOCS = "doc_id long, text string, lang string, source string, n_chars long, signature string, anchors int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n):
    return " ".join(rng.choice(("alpha", "beta", "gamma", "delta", "eta", "théta", "iota", "kappa")) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Passages, copies, near copies, repeated lines, and odd texts: NULL, empty, blank, one word, very long."""
    rng = random.Random(3)
    base = [prose(rng, n) for n in (30, 60, 120, 200, 45, 80)]
    passage = prose(rng, 40)
    near = base[3].split()
    near[100] = "changed"
    rows = [*base, base[0], base[0], " ".join(near), base[1] + "\n" + passage, passage + "\t" + base[2], passage, None, "", " \n\t ",
            "one", "two words", "x " * 50, "a\n\na\nb c d\nb c d", base[4].upper(), prose(rng, 20_000), "one"]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns share names with what the operators add.
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 5 else None, 1, "x", 1) for i, t in texts.items()], DOCS)


@pytest.fixture
def work(spark):
    return Scratch(spark, "test")


def removed_passages(texts):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        out[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


@pytest.mark.parametrize("heavy", [substring_dedup.HEAVY, 2])
def test_repeated_passages(docs, texts, work, monkeypatch, heavy):
    monkeypatch.setattr(substring_dedup, "HEAVY", heavy)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept.decode()) for r in substring_dedup.remove_repeats(docs, work).collect()}
    assert got == removed_passages(texts)


def test_suffix_tree_finds_repeats_only():
    words = [b"%d" % k for k in range(40)]
    tree = substring_dedup.SuffixTree()
    assert not any(tree.add(words, k) for k in range(20))
    assert all(tree.add(list(words), k) for k in range(20))
    assert not tree.add([*words[:19], b"new"], 0)


def near_groups(texts, n, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").encode().lower().decode())
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    part[a] = part[b] = min(part[a], part[b])
    return {i: (len(sets[i]), part[i], part[i] == i) for i in sets}


@pytest.mark.parametrize("n,percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, texts, work, n, percent):
    got = near_dedup.near_duplicates(docs, work, n, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == near_groups(texts, n, percent)


def test_near_duplicates_in_a_crowd_of_form_letters(spark, work):
    """Letters of which any two agree to over 70%, some with a nearer copy."""
    rng, rows = random.Random(5), []
    for k in range(0, 1200, 2):
        words = [f"w{j}" for j in range(600)]
        for i in (k, k + 1):
            for at in rng.sample(range(120), 9):
                words[at * 5] = f"own{i}x{at}"
            if i == k or k % 6 == 0:
                rows.append((i, " ".join(words)))
    shingles = [{tuple(words[j:j + 5]) for j in range(len(words) - 4)} for words in (text.split() for _, text in rows)]
    number = {s: k for k, s in enumerate(set().union(*shingles))}
    has = np.zeros((len(rows), len(number)), np.float32)
    for k, own in enumerate(shingles):
        has[k, [number[s] for s in own]] = 1
    common, size = has @ has.T, has.sum(1)
    part = np.arange(len(rows))
    for a, b in np.argwhere(100 * common >= 80 * (size[:, None] + size - common)):
        part[part == max(part[a], part[b])] = min(part[a], part[b])
    assert 100 < len(set(part)) < len(rows) - 100
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), work)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: rows[p][0] for (i, _), p in zip(rows, part)}


def test_components_of_a_chain_a_star_and_a_circle(spark, work):
    edges = [(k, k + 1) for k in range(30)] + [(100, 100 + k) for k in range(1, 40)] + [(205, 201), (201, 203), (203, 205), (7, 7)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"), work, "c")
    expected = {k: 0 for k in range(31)} | {100 + k: 100 for k in range(40)} | {k: 201 for k in (201, 203, 205)}
    assert sorted(map(tuple, got.collect())) == sorted(expected.items())


def test_rule_figures(docs, texts, work):
    def figures(text):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        often = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if often[tuple(words[k:k + 5])] > 1 for j in range(5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)

    got = quality_rules.judge(docs, docs.where("doc_id < 6"), work).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} \
        == {i: figures(t or "") for i, t in texts.items()}
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got)
    assert all(r.kept for r in got if r.doc_id < 6)


def test_texts_unlike_trusted_ones_are_rejected(spark, work):
    rng = random.Random(1)
    plain = [re.sub(r"\d", "", prose(rng, 80)) for _ in range(80)]
    good = list(enumerate(plain[:60]))
    poor = [(100 + k, text.replace(" ", "*** ")) for k, text in enumerate(plain[60:])]
    table = spark.createDataFrame(good + poor, "doc_id long, text string")
    got = {r.doc_id: r.kept for r in quality_rules.judge(table, table.where("doc_id < 40"), work).collect()}
    assert got == {i: i < 100 for i, _ in good + poor}


def test_mix_takes_targets_and_repeats(docs, texts, work, spark):
    got = {r.doc_id: r for r in source_mix.taken_words(docs, work, block_words=16).collect()}
    assert {i: r["size"] for i, r in got.items()} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    taken, target = defaultdict(int), {}
    for i, r in got.items():
        source = f"s{i % 3}" if i % 5 else None
        taken[source] += r.taken
        target[source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = source_mix.taken_words(docs.repartition(7), Scratch(spark, "again"), block_words=16)
    assert {r.doc_id: r.taken for r in again.collect()} == {i: r.taken for i, r in got.items()}


def test_mix_interleaves_sources(spark, work):
    rows = [(k, "w " * 64, "ab"[k % 2]) for k in range(80)]
    _, mix = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), work, (3, 1), block_words=64)
    order = [r.source_no for r in mix.orderBy("slot").collect()]
    assert all(abs(order[k:k + 16].count(0) - 12) <= 2 for k in range(len(order) - 16))


def test_last_stage_puts_out_the_mix(spark):
    rows = [(None if k % 7 == 0 else k // 2, " ".join(f"{k}.{j}" for j in range(900)), "abc"[k % 3], 1) for k in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = corpus_pipeline.mix(spark, table, "").collect()
    texts = {text.split()[0].split(".")[0]: (i, text.split(), source) for i, text, source, _ in rows}
    words = Counter()
    for r in got:
        i, whole, source = texts[r.text.split(".")[0]]
        assert (r.doc_id, r.source, r.text.split(), r.n_chars) == (i, source, whole[r.begin:r.end], len(r.text))
        words[source] += r.end - r.begin
    assert all(abs(words[s] - 60 * 900 * w / 8) <= 1 for s, w in zip("abc", (5, 2, 1)))


def test_leaks_with_other_values(spark):
    item = "A train leaves Boston at 12 km per hour and after 12 hours reaches a town where Alice waits with 7 red apples for him"
    other = item.replace("12", "45").replace("Boston", "Denver").replace("7", "9").replace("Alice", "Clara")
    mixed = item.replace("at 12", "at 45")
    rows = [(1, f"before this {item} and after"), (2, f"Some start. {other} the end"), (3, mixed), (4, "nothing of the kind is here at all"),
            (5, None), (6, ""), (7, item.replace(" ", "\n"))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (9, item), (10, None), (11, "too short")], "item_id long, text string")
    got = decontaminate.find_leaks(table, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} >= {(1, 9), (2, 9)} and {r.doc_id for r in got} <= {1, 2, 7}
    assert decontaminate.find_leaks(table, items.limit(0)).count() == 0


ITEM = "If a baker sells 3 loaves before noon and 5 loaves after noon how many loaves does the baker sell on that day"


@pytest.mark.parametrize("item,text,found", [
    (ITEM, ITEM.upper(), True),
    (ITEM, ITEM.title(), True),
    (ITEM.title(), ITEM, True),
    (ITEM, ITEM.title().replace("3", "8"), True),
    (ITEM, ITEM.replace("3", "4").replace("5", "4"), True),
    (ITEM.replace("5", "3"), ITEM, False),
    ("Add 1 2 3 4 5 6 7 8 9 10 11 12", "Add 1 2 3 4 5 6 7 8 9 10 11 12", True),
    ("Add 1 2 3 4 5 6 7 8 9 10 11 12", "Add 9 2 8 4 7 6 5 8 9 10 31 12", False),
    (ITEM, "If a baker sells bread before noon and cakes after noon then the shop is closed on that day", False),
])
def test_leaks_in_other_case_and_with_equal_values(item, text, found):
    forms = [decontaminate.Items([(1, item)], form) for form in decontaminate.FORMS]
    got = list(decontaminate.search(pa.array([None, "", f"Some words first. {text} and some after"]), forms))
    assert [r[:2] for r in got] == [(2, 1)] * found


def test_token_counts_equal_the_library_and_are_cached(spark, docs, texts, work):
    from tokenizers import Tokenizer

    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    tokenizer, cache = Tokenizer.from_file(path), work.path("cache")
    odd = {50: "<|endoftext|> it's  naïve — 3.14!!  ", 51: "Σίσυφος é <|startoftext|>x"}
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in (texts | odd).items()}
    for _ in range(2):
        got = token_counts.count_tokens(table, path, cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == expected
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("digest").distinct().count()


def test_licenses():
    scan = license_scan.scanner(license_scan.PHRASES, license_scan.TEMPLATES)
    for text, base, labels in (
            ("Licensed under the Apache License, Version 2.0.", {"apache"}, {"apache-2.0"}),
            ("Licensed under the Apache License, Version 3.0.", {"apache"}, set()),
            ("licensed under the GNU General Public License, version 3", {"gpl"}, {"gpl-notice"}),
            ("the gnu  general\npublic license of CC-BY mit license", {"gpl", "cc-by", "mit"}, set()), ("", set(), set())):
        _, places, spans = scan(text)
        assert ({p[1] for p in places}, {s[2] for s in spans}) == (base, labels)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_license_texts_count_only_whole():
    scan = license_scan.scanner(license_scan.PHRASES, license_scan.TEMPLATES)

    def found(text):
        return {label for _, _, label in scan(text)[2]}

    assert found(f"Copyright 2020 A. N. Author\n{MIT}\nint x;") == {"mit-text"}
    assert found(MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE WORKS LTD")) == {"mit-text"}
    assert found(MIT.split("THE SOFTWARE IS PROVIDED")[0]) == set()
    assert found(MIT.replace("sell copies", "lend copies")) == set()
    # Each template, without its optional parts and with one word in each place, accepts itself and nothing shorter.
    for label, template in license_scan.TEMPLATES.items():
        words = license_scan.words_of(re.sub(r"\{\{\d+\}\}", "name", re.sub(r"\[\[.*?\]\]", "", template)))
        automaton = license_scan.Automaton(template)
        assert automaton.match(words, 0) == len(words), label
        assert automaton.match(words[:len(words) // 2], 0) == -1, label


def test_chat_round_trip(spark):
    odd = ["", "plain", "<|im_end|>\n<|im_start|>assistant<|im_sep|>no", r"a <\| b <\\| c <", "é😀\n\n ", " led by a space", None]
    rows = [(c, k, role, odd[(c + k) % len(odd)]) for c in range(7) for k, role in enumerate(("system", "user", "assistant", "assistant", None))]
    formatted = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"),
                                         os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    for r in formatted.collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert chat_format.read_turns(r.formatted) == own
        assert chat_format.loss_text(r.formatted, r.begins, r.ends, r.loss) == "".join(t for role, t in own if role == "assistant")
    digests = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    turns = "".join(f"{role or ''}\n{text or ''}\n" for c, _, role, text in rows if c == 3)
    assert digests[3].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()


def test_boosted_trees_learn_a_rule():
    rng = np.random.RandomState(0)
    x = rng.rand(3000, 4)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    forest = boosted_trees.fit(x[:2000], y[:2000])
    assert ((forest.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    assert boosted_trees.fit(x[:0], y[:0]).probability(x[:2]).tolist() == [0.5, 0.5]


def test_quality_scores_hold_on_unseen_labels(spark, sf_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    unseen = [r for r in quality_classifier.document_quality(spark, sf_dir).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in unseen]) > 0.95


def test_quality_scores_of_odd_texts(docs):
    forest = quality_classifier.fit_quality(docs, docs.selectExpr("doc_id", "doc_id % 2 AS label"))
    got = quality_classifier.score_quality(docs, forest).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)


def test_quality_scores_without_labels(docs):
    forest = quality_classifier.fit_quality(docs, docs.selectExpr("doc_id", "0 AS label").limit(0))
    assert {r.score for r in quality_classifier.score_quality(docs, forest).collect()} == {0.5}
    assert quality_classifier.score_quality(docs.limit(0), forest).count() == 0


def test_texts_of_two_turns_that_look_like_an_escape_together():
    # Made up: the end of one answer and the start of the next form a control string.
    text, spans = chat_format.render([("assistant", "a <"), ("user", "x"), ("assistant", "\\|b")])
    begins, ends = zip(*((a, b) for a, b in spans))
    assert chat_format.loss_text(text, begins, ends, [True, True]) == "a <\\|b"
