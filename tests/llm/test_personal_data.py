"""Personal data in texts made up for these tests; no address or number belongs to anyone."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from closingbell.llm import pii

TEXTS = [
    f"Write to {name}{i}@mail{i}.example.org or call +49 151 {2000000 + 7919 * i}. Order {i * 37} of {i % 28 + 1}.{i % 12 + 1}.2026 is +1 ahead."
    for i, name in enumerate(["anna", "ben", "carla", "dev"] * 60)
]


@pytest.fixture(scope="module")
def field():
    return pii.fit_field(TEXTS)


def test_loose_mentions_of_known_entities_are_found(field):
    text = "Call +49 170 5551234 today. Later 49/170/555/1234, not 49/170/999/8888, and +1 more."
    base, spans = pii.find_spans(field, text, 0.95)
    assert [text[a:b] for a, _, b in base] == ["+49 170 5551234"]
    assert [text[a:b] for a, kind, b in spans if kind == 3] == ["+49 170 5551234", "49/170/555/1234"] and len(spans) == 2


def test_most_hidden_mentions_are_found_without_false_ones(field):
    source, hidden, found, wrong = random.Random(3), 0, 0, 0
    for text in TEXTS[:100]:
        changed, spans = pii.with_loose_mentions(text.replace("151", "160"), source)
        base = pii.pattern_spans(changed)
        loose = [span for span in spans if span not in base]
        added = [span for span in pii.find_spans(field, changed, 0.95)[1] if span not in base]
        hidden, found = hidden + len(loose), found + len([span for span in added if span in loose])
        wrong += len([span for span in added if span not in loose])
    assert found > 0.8 * hidden > 80 and wrong <= 0.02 * hidden


def test_messages_give_the_exact_marginals_of_a_tree():
    source = np.random.default_rng(4)
    labels = pii.OTHER + 1
    field = pii.SkipChainField(source.normal(size=(pii.SPACE, labels)), *source.normal(size=(2, labels, labels)))
    features = source.integers(0, pii.SPACE, (4, pii.FEATURES))
    chain, skip = np.array([[0, 1], [2, 3]]), np.array([[0, 3]])
    found = field.marginals(pii.Tokens([0] * 4, [1] * 4, [True] * 4, features, chain, skip))
    local, expected = field.nodes[features].sum(axis=1), np.zeros((4, labels))
    for choice in product(range(labels), repeat=4):
        score = sum(local[node, label] for node, label in enumerate(choice))
        score += sum(field.chain[choice[a], choice[b]] for a, b in chain) + sum(field.skip[choice[a], choice[b]] for a, b in skip)
        expected[range(4), choice] += np.exp(score)
    assert found == pytest.approx(expected / expected.sum(axis=1, keepdims=True), abs=1e-4)


def plain_spans(text):
    """The well-formed entities by their definitions, as kind:start:end."""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            spans.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def test_query_columns_equal_the_definitions(spark):
    source = random.Random(6)
    pieces = ["a.b@c.example.org", "x@y", "1.2.3.4", "10.0.0.256", "4539 1488 0343 6467", "+1 (555) 010-9999", "é", "+", "7", "12-34", " ", ".", "@"]
    texts = ["".join(source.choice(pieces) for _ in range(source.randrange(12))) for _ in range(300)] + [None, "", "9" * 50_000, *TEXTS[:50]]
    documents = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, spans int")
    rows = pii.personal_data(documents).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id] or "")
        written = [f"{pii.KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for _, k, _ in spans) for kind in range(4)]
        assert row.base_sha256 == sha256(",".join(written).encode()).hexdigest()
        assert set(written) - {""} <= set(row.spans.split(","))
