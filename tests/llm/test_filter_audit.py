"""The audit equals applying the filters one after the other to small made-up texts."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from closingbell.llm import filter_audit
from closingbell.session import work_dir


def failures(rows):
    """The failed filters of each (id, language, text) row, by their definitions."""
    result = []
    for key, _, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": key is not None and any(k is not None and k < key and (t or "") == text for k, _, t in rows),
        }
        result.append({name for name, bad in failed.items() if bad})
    return result


def expected_counts(rows, labels):
    failed, found = failures(rows), {}
    for part in {row[1] or "" for row in rows}:
        own = [(row[0], bad) for row, bad in zip(rows, failed) if (row[1] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                removed = [key for key, bad in left if name in bad]
                left = [(key, bad) for key, bad in left if name not in bad]
                found[part, order, step] = [
                    len(left),
                    len(removed),
                    sum(name in bad for _, bad in own) - len(removed),
                    sum(bad == {name} for _, bad in own),
                    sum(labels.get(key, (0, 0))[0] == 1 for key in removed),
                    sum(labels.get(key, (0, 0))[1] == 1 for key in removed),
                ]
        for name in "ABCDE":
            steps = [(order, step) for p, order, step in found if p == part and order[step - 1] == name]
            total = sum(found[part, order, step][1] for order, step in steps)
            for order, step in steps:
                found[part, order, step].append(total)
    return found


@pytest.mark.parametrize("trie_bytes", [1, 16_000_000])
def test_audit_equals_applying_the_filters(spark, trie_bytes, monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", trie_bytes)
    source = random.Random(1)
    base = [" ".join(f"w{source.randrange(size)}" for _ in range(count)) for size in (30, 9000) for count in (50, 150, 400)]
    base += [None, "", "A", "AB c$d", base[5] + "|", base[5].upper(), base[5][:-1], "é" * 400]
    rows = [(source.randrange(10**6), source.choice(["en", "de", None]), source.choice(base)) for _ in range(250)]
    rows += [rows[0], (rows[1][0], "fr", "other"), (rows[1][0], "fr", "another"), (None, "en", base[4]), (None, None, base[4])]
    labels = {row[0]: (source.randrange(2), source.randrange(2)) for row in rows[:150]}
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, lang string, text string, mask int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(documents.repartition(7), marks, work_dir(spark, "test-audit")).collect()
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r.part, r.filter_order, r.step): [r[name] for name in names] for r in found} == expected_counts(rows, labels)
    assert len(found) == 4 * 600


def test_tries_keep_different_texts_apart():
    source = random.Random(4)
    texts = ["".join(source.choice("ab") for _ in range(source.randrange(8))).encode() for _ in range(300)]
    trie = filter_audit.TextTrie()
    for row, text in enumerate(texts):
        trie.insert(text, (row,))
    groups = sorted(sorted(row for row, in rows) for rows in trie.terminals())
    assert groups == sorted([i for i, text in enumerate(texts) if text == one] for one in set(texts))


def test_an_empty_table_gives_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(documents, labels, work_dir(spark, "test-no-audit")).collect() == []
