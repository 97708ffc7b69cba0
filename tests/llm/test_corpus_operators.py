"""Corpus operators on small texts made up for these tests."""

from __future__ import annotations

import math
import random
import time
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from closingbell.llm import decontamination, extraction, language_model, packing, pii, quotation, rules, similarity
from closingbell.llm.factorization import fit
from closingbell.session import work_dir


def words_of(random_source, count):
    return " ".join(f"w{random_source.randrange(50)}" for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    """Random texts and edited copies, with null, empty, short, repeated and long ones, and clashing column names."""
    source = random.Random(3)
    bases = [words_of(source, source.randint(8, 60)) for _ in range(12)]
    texts = [None, "", " \n ", "one two", "One  TWO", "x" * 5000, words_of(source, 3000)]
    for _ in range(150):
        found = source.choice(bases).split()
        for _ in range(source.choice((0, 0, 1, 2, 4))):
            found[source.randrange(len(found))] = f"w{source.randrange(50)}"
        texts.append(" ".join(found))
    rows = [(i, text, "k", 1) for i, text in enumerate(texts)] + [(20, texts[20], "k", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, size int").cache()


def shingle_set(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


@pytest.fixture(scope="module")
def patchworks(spark):
    """Texts put together from shared passages: most pairs have passages in common, few are similar."""
    source = random.Random(5)
    passages = [" ".join(f"v{source.randrange(900)}" for _ in range(12)) for _ in range(14)]
    texts = [" ".join(source.sample(passages, source.randint(2, 7))) for _ in range(120)]
    texts += [text + " " + source.choice(passages) for text in source.sample(texts, 60)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").cache()


@pytest.mark.parametrize("corpus", ["documents", "patchworks"])
def test_similar_groups_equal_all_pairs(spark, corpus, request, monkeypatch):
    documents = request.getfixturevalue(corpus)
    monkeypatch.setattr(similarity, "PART_SHINGLES", 500)
    sets = {row.doc_id: shingle_set(row.text) for row in documents.collect()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = similarity.similar_groups(documents, work_dir(spark, "test-similar")).collect()
    assert len(rows) == documents.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_look_at_a_text_gives_its_set_and_its_prefix():
    source = random.Random(6)
    base = [source.choice("a bb ccc dddd eeeee ffffff".split()) + str(source.randint(0, 99)) for _ in range(200)]
    texts = [" ".join(base), " ".join(base[:90] + ["x"] + base[91:190])]
    values = [similarity.shingles(text) for text in texts]
    common = np.sort(values[0][::3])
    describe = similarity.described(common)
    found = [describe(text) for text in texts]
    for (size, node, rare, known), own in zip(found, values):
        assert (size, node) == (len(own), similarity.signature(own))
        assert not np.isin(rare.view(np.uint64), common).any() and np.isin(known.view(np.uint64), common).all()
    prefixes = [{*rare.tolist(), *known.tolist()} for _, _, rare, known in found]
    assert len(prefixes[0] & prefixes[1]) >= 0.12 * min(map(len, values))
    assert describe(texts[0]) == (*found[0][:2], None, None) and describe(None) == (0, None, None, None)


def test_passages_are_found_with_few_edits_only(spark):
    source = random.Random(4)
    letters = "abcdefghij lmnop "
    passage = "".join(source.choice(letters) for _ in range(200)).strip()
    filler = "".join(source.choice(letters) for _ in range(900))
    edited = passage[:50] + "Z" + passage[51:120] + passage[123:]
    docs = spark.createDataFrame(
        [(1, filler + passage.upper() + filler), (2, filler + edited), (3, filler), (4, None), (5, passage[:90])],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "tiny")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 7): 0, (2, 7): 4}
    assert decontamination.drop_leaks(docs, benchmark).count() == 3
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_language_model_base_scores_and_gain(spark, documents):
    def tokens(text):
        return (text or "").encode().lower().split() + [b""]

    rows = documents.collect()
    counts = Counter(t for r in rows if crc32(str(r.doc_id).encode()) % 5 != 1 for t in tokens(r.text))
    total, distinct = sum(counts.values()), len(counts)
    scored = language_model.score_texts(documents, work_dir(spark, "test-lm")).collect()
    assert len(scored) == len(rows)
    texts = {r.doc_id: tokens(r.text) for r in rows}
    for row in scored:
        expected = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in texts[row.doc_id])
        assert row.base_score == pytest.approx(expected) and row.score < 0
        assert (row.n_tokens, row.train_tokens) == (len(texts[row.doc_id]), total)


def test_language_model_scores_equal_texts_alike(spark):
    """A text's score does not depend on whether the model learnt from it."""
    source = random.Random(11)
    texts = [words_of(source, 40) for _ in range(30)]
    rows = [(i, texts[i % 30]) for i in range(150)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), work_dir(spark, "test-lm"))
    found = {}
    for row in scored.collect():
        found.setdefault(texts[row.doc_id % 30], []).append((row.held_out, row.score))
    assert any(len({held for held, _ in scores}) == 2 for scores in found.values())
    for scores in found.values():
        assert [score for _, score in scores] == pytest.approx([scores[0][1]] * len(scores))


def test_language_model_chances_sum_to_one():
    source = np.random.default_rng(2)
    classes = source.integers(0, language_model.CLASSES, 500)
    counts = source.integers(1, 90, 500)
    size = language_model.CLASSES
    vocabulary = language_model.Vocabulary(
        int(counts.sum()), 500, np.arange(size), np.bincount(classes, counts, size), np.bincount(classes, minlength=size)
    )
    weights = source.normal(size=(101, size)).astype(np.float32)
    rows = language_model.history(source.integers(0, 2**63, 50).astype(np.uint64), classes[:50], np.array([0, 20]), 100)
    chances = language_model.class_chances(weights, rows)
    # Each class has room for one word that training texts lack.
    words = np.append(vocabulary.word_chances(counts, classes), vocabulary.word_chances(np.zeros(size, int), np.arange(size)))
    total = (chances[:, np.append(classes, np.arange(size))] * words).sum(axis=1)
    assert total == pytest.approx(np.ones(50), rel=1e-5)


def test_language_model_learns_from_history(spark):
    """After "a" comes a word in -ing, after "b" one in -ed: word counts cannot tell, the history can."""
    source = random.Random(4)
    rows = []
    for i in range(400):
        words = [f"{first} {source.choice('xyz')}{'ing' if first == 'a' else 'ed'}" for first in source.choices("ab", k=60)]
        rows.append((i, " ".join(words)))
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), work_dir(spark, "test-lm"))
    base, score = scored.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.85 * base


def test_language_model_of_an_empty_table(spark):
    assert language_model.score_texts(spark.createDataFrame([], "doc_id long, text string"), work_dir(spark, "test-lm")).count() == 0


def test_personal_data_patterns():
    text = "a.b@c.example.org, 10.0.0.256, 1.2.3.4, 4539 1488 0343 6467 and +1 (555) 010-9999 @ x@y"
    spans = [(pii.KINDS[kind], text[start:end]) for start, kind, end in pii.pattern_spans(text)]
    assert spans == [
        ("email", "a.b@c.example.org"), ("ip", "1.2.3.4"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999"),
    ]
    assert pii.pattern_spans("") == [] and pii.pattern_spans("a" * 200_000 + "@") == []


def test_rule_counts():
    text = "a b c d e f a b c d e g\nx y\nx y\n|"
    counts = dict(zip((part.split()[0] for part in rules.TRAITS.split(", ")), rules.traits(text)))
    assert (counts["n_words"], counts["n_symbols"], counts["n_dup_lines"], counts["n_repeat_words"]) == (17, 1, 1, 10)
    assert rules.traits(None)[:5] == (0, 0, 0, 0, 0)


def test_bucket_edges_are_optimal():
    source = random.Random(7)
    for buckets in (1, 2, 3, 4, 9):
        lengths = np.array(sorted(source.sample(range(0, 60), 8)))
        counts = np.array([source.choice((1, 2, 50, 1000)) for _ in lengths])

        def padded(edges):
            return sum(int(c) * min(e for e in edges if e >= n) for n, c in zip(lengths, counts))

        best = min(padded([*some, lengths[-1]]) for some in combinations(lengths, min(buckets, 8) - 1))
        edges = packing.best_edges(lengths, counts, buckets)
        assert padded(edges) == best and len(edges) <= buckets
    assert packing.best_edges(np.array([], int), np.array([], int), 4) == []
    assert len(packing.best_edges(np.arange(50_000), np.ones(50_000, int), 16)) == 16


def test_packing_keeps_every_row_within_the_budget(spark, documents):
    packed = packing.pack(documents, work_dir(spark, "test-pack"), token_budget=200, buckets=4)
    assert packed.count() == documents.count()
    sizes = packed.groupBy("batch").agg(F.count("*").alias("n"), F.max("padded_length").alias("width"))
    assert sizes.where("n > 1 and n * width > 200").count() == 0


def test_factor_pairs_learn_what_sums_cannot():
    rows = [np.array(row) for row in ([0, 1, 2], [0, 3], [1, 3], [2, 3]) for _ in range(80)]
    model = fit(rows, [1] * 80 + [0] * 240, {slot: slot for slot in range(4)}, epochs=40)
    chance = [model.probability(row.tolist()) for row in rows[::80]]
    assert chance[0] > 0.5 > max(chance[1:])


def test_page_text_without_boilerplate():
    page = (
        '<body><nav><a href="/">Home</a></nav><script>var a="<p>no</p>";</script><article><h1>A &amp; B</h1>'
        '<p>First  <b>line</b><br>goes on here.<p>Second one.</article><div class="comments"><p>Nice post!</p></div>'
        "<footer>&copy; site</footer></body>"
    )
    model = extraction.fit(extraction.labelled_pages())
    assert extraction.main_text(model, page) == "A & B\n\nFirst line goes on here.\n\nSecond one."
    assert extraction.main_text(model, None) == "" and extraction.main_text(model, "<p") is not None


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<head><title>T</title><meta charset=utf-8><body><p>One<p>Two", ["One", "Two"]),
        ("<head><title>T</title><header>Top</header><p>One", ["Top", "One"]),
        ("<HEAD><style>p {}</styles></STYLE ></HEAD><p>One", ["One"]),
        ("<p>a < b and c > d, 1 <2> 0</p>", ["a < b and c > d, 1 <2> 0"]),
        ("<p class=\"a\"\">Hello<p title=don't>you</p>", ["Hello", "you"]),
        ("<p title='a > b' id = \"c>d\">One</p><p data-x=\">Two</p>", ["One", "Two"]),
    ],
)
def test_page_blocks_keep_all_visible_text(page, texts):
    assert [block.text for block in extraction.read_blocks(page)] == texts


def test_quotes_give_reply_order(spark):
    rows = [
        (1, 0, "user", "How are you?"), (1, 1, "user", "Other topic"),
        (1, 2, "assistant", "> how  are you?\nFine."), (1, 3, "user", ">> How are you?\n> Fine.\nGood"), (2, 0, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = quotation.rebuild_conversations(messages, work_dir(spark, "test-quotes")).collect()
    assert sorted((r.conv_id, r.turn, r.thread, r.position, r.reply_to, r.text) for r in found) == [
        (1, 0, 0, 0, None, "How are you?"), (1, 1, 1, 0, None, "Other topic"), (1, 2, 0, 1, 0, "Fine."),
        (1, 3, 0, 2, 2, "Good"), (2, 0, 0, 0, None, None),
    ]


def test_the_message_with_most_quoted_lines_is_answered(spark):
    rows = [
        (1, 0, "user", "Hello\nWhere is the map?\nThanks"), (1, 1, "user", "Hello"), (1, 2, "user", "Thanks"),
        (1, 3, "user", "> Hello\n> Where is the map?\n> Thanks\nIn the drawer."), (1, 4, "user", "> Hello\nHi!"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert {r.turn: r.reply_to for r in quotation.find_answered(quotation.read_lines(messages)).collect()} == {3: 0, 4: 1}


def test_deeper_quotes_link_a_message_whose_answered_one_is_missing(spark):
    rows = [
        (1, 0, "user", "Where is the map?"), (1, 1, "user", "Is it late?"),
        (1, 5, "user", ">> Where is the map?\n> A lost answer\nThanks"),
        (1, 6, "user", ">>> Where is the map?\n>> Is it late?\nYes"), (1, 7, "user", ">> Never written\nWhat?"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert {r.turn: r.reply_to for r in quotation.find_answered(quotation.read_lines(messages)).collect()} == {5: 0, 6: 1}


def test_a_message_between_other_writers_of_its_lines_is_answered(spark):
    source = random.Random(9)
    texts = ["Hello\nThanks", "Hello", "Thanks", "Hello\nThanks\nBye", "Hello\nBye", "Thanks", "Bye", "Hello",
             "> Hello\n> Thanks\n> Bye\nYes"]
    # Made-up messages that write and quote a few common lines.
    texts += ["\n".join([*(f"> L{n}" for n in source.sample(range(6), source.randint(0, 5))),
                         *(f"L{n}" for n in source.sample(range(6), source.randint(1, 4)))]) for _ in range(80)]
    messages = spark.createDataFrame([(1, n, text) for n, text in enumerate(texts)], "conv_id long, turn int, text string")
    expected, written = {}, []
    for turn, text in enumerate(texts):
        quoted = {line[2:] for line in text.split("\n") if line.startswith("> ")}
        shared = max(((len(quoted & own), n) for n, own in enumerate(written)), default=(0, 0))
        if shared[0]:
            expected[turn] = shared[1]
        written.append({line for line in text.split("\n") if not line.startswith("> ")})
    found = quotation.find_answered(quotation.read_lines(messages)).collect()
    assert {row.turn: row.reply_to for row in found} == expected and expected[8] == 3


def test_positions_do_not_depend_on_the_ranges_of_turns(spark):
    rows = [(1, 0, "user", "Line 0")] + [(1, n, "user", f"> Line {n - 1}\nLine {n}") for n in range(1, 12)]
    rows += [rows[4], rows[4], (1, 20, "user", "Alone"), (1, None, "user", None), (None, 1, "user", "> Line 0"), (1, 8, None, "")]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole, cut = (
        sorted(map(repr, quotation.rebuild_conversations(messages, work_dir(spark, "test-ranges"), turns).collect()))
        for turns in (1000, 3)
    )
    assert cut == whole and len(cut) == len(rows)
    positions = [row.position for row in quotation.rebuild_conversations(
        messages, work_dir(spark, "test-ranges"), 3).where("conv_id = 1 and thread = 0").collect()]
    assert sorted(positions) == list(range(15))


def fewest_edits(passage, text):
    """Edits between the passage and its best stretch of the text, over the whole table of distances."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (letter != other), above[j] + 1, row[-1] + 1))
    return min(row)


def test_a_copied_half_of_a_long_passage_is_found(spark):
    source = random.Random(5)
    passage = " ".join("".join(source.choices("abcdefgh", k=6)) for _ in range(45))
    ruled = "Name: " + "_" * 300
    texts = {
        1: f"Seen: {passage[:150]} and so on", 2: f"Seen: {passage[-150:]}", 3: f"Both {passage} whole",
        4: f"A short run {passage[100:150]} only", 5: "_" * 400, 6: None, 7: f"So {passage[90:170]}X{passage[171:280]} on",
    }
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(8, passage), (9, ruled), (10, None)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in decontamination.find_leaks(documents, benchmark).collect()}
    assert set(found) == {(1, 8), (2, 8), (3, 8), (7, 8)}
    assert (found[3, 8].start, found[3, 8].end, found[3, 8].edits) == (5, 5 + len(passage), 0)
    kept = decontamination.drop_leaks(documents, benchmark).collect()
    assert sorted(row.doc_id for row in kept) == [4, 5, 6]


def test_passages_equal_a_search_over_all_stretches(monkeypatch):
    monkeypatch.setattr(decontamination, "STRETCH", 150)
    source = random.Random(11)

    def letters(count):
        return "".join(source.choice("abcdef ghi") for _ in range(count)).strip()

    passages = [letters(source.randint(50, 110)) for _ in range(5)] + ["ab" * 30, "cab"]
    index = decontamination.build_index(list(enumerate(passages)), 0.06)
    budget = {item: int(edits) for item, edits in zip(index.items, index.edits)}
    hits = 0
    for _ in range(40):
        item = source.randrange(5)
        copied = list(passages[item])
        for _ in range(source.randrange(8)):
            copied[source.randrange(len(copied))] = source.choice(["", "x", "yz"])
        text = letters(source.randrange(200)) + "".join(copied) + letters(source.randrange(200))
        found = {index.items[one]: edits for one, edits, _, _ in decontamination.find_passages(index, text)}
        best = {item: fewest_edits(passages[item], text) for item in budget}
        assert {k: v for k, v in found.items() if k in budget} == {k: v for k, v in best.items() if v <= budget[k]}
        hits += len(found)
    assert hits > 10
    exact = decontamination.find_passages(index, "x " + "ab" * 30 + " cab. scabs")
    assert [(index.items[item], *match) for item, *match in exact] == [(5, 0, 2, 62), (6, 0, 63, 66)]


def test_long_runs_of_one_character_are_searched_quickly():
    index = decontamination.build_index([(1, "_" * 300), (2, "Fill in: " + "_" * 300 + " and sign below the line.")], 0.06)
    started = time.monotonic()
    found = decontamination.find_passages(index, "_" * 1_000_000)
    assert [index.items[item] for item, *_ in found] == [1] and time.monotonic() - started < 20


def test_rules_on_tables_without_usable_texts(spark):
    failing = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "a b", 0), (4, "x y z u v " * 9, 0)], "doc_id long, text string, pattern int")
    found = rules.judge_quality(failing, work_dir(spark, "test-failing")).collect()
    assert sorted((r.doc_id, r.base_failed, r.kept) for r in found) == [(i, True, False) for i in (1, 2, 3, 4)]
    assert rules.judge_quality(failing.limit(0), work_dir(spark, "test-no-texts")).collect() == []
