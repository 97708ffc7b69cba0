"""Personal data found by patterns and a skip-chain conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, payment cards and
phone numbers. The random field labels every token with a digit or an @ from
its shape; tokens next to each other and distant tokens with the same digits or
mailbox share potentials, so an entity written out in one place is recognised
in other places of the document too. Labels come from loopy message passing.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.text import map_texts, rewrite_texts

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
Span = tuple[int, int, int]

MARKS = re.compile(r"[0-9@]")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
NOT_DIGITS = re.compile(r"[^0-9]+")
SHAPE = ((re.compile(r"[A-Za-z\x80-\U0010ffff]+"), "a"), (re.compile(r"[0-9]+"), "0"))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def emails(text: str) -> list[Span]:
    """Leftmost addresses; each @ is extended to the left once, so long texts take linear time."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in MAILBOX:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            found.append((start, 0, end))
        at = text.find("@", max(end, at + 1))
    return found


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of all well-formed entities, by start and kind; kinds may overlap."""
    if not MARKS.search(text):
        return []
    found = emails(text)
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", match[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 10 <= len(NOT_DIGITS.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


@dataclass
class Tokens:
    """Tokens with a digit or an @, as nodes of the random field.

    `whole` tells which have a mailbox or enough digits to be an entity alone.
    """

    starts: list[int]
    ends: list[int]
    whole: list[bool]
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


FEATURES = 6
#: Log-potential of a label that is known.
CERTAIN = 30.0
SPACE = 1 << 12


def read_tokens(text: str) -> Tokens:
    """Nodes with their features; edges join neighbours, and each token to the first one it resembles."""
    starts, ends, whole, features, chain, skip = [], [], [], [], [], []
    first: dict[str, int] = {}
    before, position = "", -2
    for place, match in enumerate(TOKEN.finditer(text)):
        token = match[0]
        if not MARKS.search(token):
            continue
        node = len(starts)
        core = token.strip(".,;:!?\"'")
        start = match.start() + token.find(core) if core else match.start()
        starts.append(start)
        ends.append(start + len(core or token))
        digits = NOT_DIGITS.sub("", core)
        shape = core
        for pattern, sign in SHAPE:
            shape = pattern.sub(sign, shape)
        near = before if position == place - 1 else ""
        features.append(
            [
                crc32(part.encode("utf-8", "surrogatepass")) % SPACE
                for part in (
                    f"s{shape}", f"d{min(len(digits), 20)}", f"{shape}{len(digits)}",
                    f"l{min(len(core), 40)}", f"b{near}", f"{near}>{shape}",
                )
            ]
        )
        if node and position == place - 1:
            chain.append((node - 1, node))
        key = None
        if "@" in core.strip("@"):
            key = "mailbox " + core.split("@")[0].lower()
        elif len(digits) >= 7:
            key = "digits " + digits[-7:]
        whole.append(key is not None)
        if key and first.setdefault(key, node) != node:
            skip.append((first[key], node))
        before, position = shape, place
    edges = lambda pairs: np.array(pairs, np.int64).reshape(-1, 2)
    return Tokens(starts, ends, whole, np.array(features, np.int64).reshape(-1, FEATURES), edges(chain), edges(skip))


def pattern_labels(tokens: Tokens, spans: list[Span]) -> np.ndarray:
    """The kind of the first pattern span that covers part of each token, else OTHER."""
    labels = np.full(len(tokens.starts), OTHER)
    low = np.searchsorted(tokens.ends, [start for start, _, _ in spans], "right")
    high = np.searchsorted(tokens.starts, [end for _, _, end in spans], "left")
    for (_, kind, _), a, b in zip(reversed(spans), low[::-1].tolist(), high[::-1].tolist()):
        labels[a:b] = kind
    return labels


@dataclass
class SkipChainField:
    """Log-potentials: per feature and label, per neighbouring labels, and per resembling labels."""

    nodes: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, tokens: Tokens, known: np.ndarray | None = None) -> np.ndarray:
        """Label probabilities of each token by damped loopy sum-product passing until the messages settle.

        `known` gives the labels that are certain, and OTHER where none is. A
        field with loops may keep swinging; it is read after as many rounds as
        it has tokens, and 50 more.
        """
        local = self.nodes[tokens.features].sum(axis=1)
        if known is not None:
            local[known != OTHER] = -CERTAIN
            local[np.arange(len(known)), known] += CERTAIN * (known != OTHER)
        edges = np.concatenate([tokens.chain, tokens.skip])
        forward = np.concatenate(
            [np.repeat(self.chain[None], len(tokens.chain), 0), np.repeat(self.skip[None], len(tokens.skip), 0)]
        )
        source = np.concatenate([edges[:, 0], edges[:, 1]])
        target = np.concatenate([edges[:, 1], edges[:, 0]])
        potential = np.exp(np.concatenate([forward, forward.transpose(0, 2, 1)]))
        messages = np.zeros((len(source), OTHER + 1))
        back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
        belief = local.copy()
        for _ in range(len(local) + 50 if len(edges) else 0):
            incoming = belief[source] - messages[back]
            incoming = np.exp(incoming - incoming.max(axis=1, keepdims=True))
            sent = np.log(np.einsum("el,elm->em", incoming, potential))
            change = 0.5 * (sent - sent.max(axis=1, keepdims=True) - messages)
            messages += change
            belief = local.copy()
            np.add.at(belief, target, messages)
            if np.abs(change).max() < 1e-6:
                break
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def rewritten(text: str, kind: int, random: Random) -> str:
    """An entity as people write it loosely, which the patterns miss; empty if there is no such form."""
    if kind == 0:
        mailbox, domain = text.split("@")
        return f"{mailbox}@{domain.split('.')[0]}"
    digits = NOT_DIGITS.sub("", text)
    if kind == 1:
        return ""
    sign = random.choice("./_")
    size = random.choice((3, 4))
    return sign.join(digits[max(end - size, 0) : end] for end in range(len(digits) % size or size, len(digits) + 1, size))


def with_loose_mentions(text: str, random: Random) -> tuple[str, list[Span]]:
    """A training text and its entities, some of them mentioned again in a loose form.

    Each is followed by a decoy of the same form with other characters, which is
    no entity: what tells them apart is whether the document has it elsewhere.
    """
    spans = pattern_spans(text)
    for start, kind, end in random.sample(spans, min(len(spans), 4)):
        loose = rewritten(text[start:end], kind, random)
        if not loose:
            continue
        decoy = "".join(random.choice("0123456789") if c.isdigit() else random.choice("abcdefgh") if c.isalpha() else c for c in loose)
        text += f" see {loose} or {decoy}"
        place = len(text) - len(f"{loose} or {decoy}")
        spans.append((place, kind, place + len(loose)))
    return text, sorted(spans)


def fit_field(texts: list[str], steps: int = 150, rate: float = 0.3, decay: float = 1e-3) -> SkipChainField:
    """Learn the potentials by pseudo-likelihood, from pattern spans and loose mentions of the same entities.

    Each token is predicted from its features and its neighbours' labels, so no
    message passing is needed while training. Tokens that the patterns miss
    though they resemble an entity of the text are not taken as harmless: they
    do not count.
    """
    random = Random(5)
    marked = [with_loose_mentions(text, random) for text in texts]
    texts = [text for text, _ in marked]
    field = SkipChainField(np.zeros((SPACE, OTHER + 1)), np.zeros((OTHER + 1,) * 2), np.zeros((OTHER + 1,) * 2))
    read = [read_tokens(text) for text in texts]
    sizes = np.cumsum([0, *(len(tokens.starts) for tokens in read)])
    if not sizes[-1]:
        field.nodes[:, OTHER] = 1.0
        return field
    features = np.concatenate([tokens.features for tokens in read])
    labels = np.concatenate([pattern_labels(tokens, spans) for tokens, (_, spans) in zip(read, marked)])
    chain = np.concatenate([tokens.chain + shift for tokens, shift in zip(read, sizes)])
    skip = np.concatenate([tokens.skip + shift for tokens, shift in zip(read, sizes)])
    truth = np.eye(OTHER + 1)[labels]
    unsure = np.concatenate([skip[:, i][(labels[skip[:, i]] == OTHER) & (labels[skip[:, 1 - i]] != OTHER)] for i in (0, 1)])
    seen = [np.full_like(part, 1e-6) for part in (field.nodes, field.chain, field.skip)]
    for _ in range(steps):
        scores = field.nodes[features].sum(axis=1)
        for (a, b), table in ((chain.T, field.chain), (skip.T, field.skip)):
            np.add.at(scores, b, table[labels[a]])
            np.add.at(scores, a, table.T[labels[b]])
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (scores / scores.sum(axis=1, keepdims=True) - truth) / len(labels)
        error[unsure] = 0
        steps_taken = [np.zeros_like(field.nodes), np.zeros_like(field.chain), np.zeros_like(field.skip)]
        for column in features.T:
            np.add.at(steps_taken[0], column, error)
        for (a, b), step in ((chain.T, steps_taken[1]), (skip.T, steps_taken[2])):
            np.add.at(step, labels[a], error[b])
            np.add.at(step.T, labels[b], error[a])
        steps_taken[2] = (steps_taken[2] + steps_taken[2].T) / 2
        for part, step, total in zip((field.nodes, field.chain, field.skip), steps_taken, seen):
            step += decay * part / len(labels)
            total += step**2
            part -= rate * step / np.sqrt(total)
    return field


def find_spans(field: SkipChainField, text: str, certainty: float) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and all spans: those plus tokens that the field is certain of.

    Tokens inside a pattern span add nothing.
    """
    base = pattern_spans(text)
    tokens = read_tokens(text) if MARKS.search(text) else None
    if not tokens or not tokens.starts:
        return base, base
    known = pattern_labels(tokens, base)
    free = known == OTHER
    if not free.any():
        return base, base
    chance = field.marginals(tokens, known)
    kinds = chance.argmax(axis=1)
    sure = free & np.array(tokens.whole) & (kinds != OTHER) & (chance.max(axis=1) >= certainty)
    added = [(tokens.starts[i], int(kinds[i]), tokens.ends[i]) for i in np.flatnonzero(sure)]
    return base, sorted(base + added)


def train_field(documents: DataFrame, sample_rows: int = 4_000) -> SkipChainField:
    """Fit the field on about `sample_rows` documents that hold digits or an @, chosen by a hash."""
    marked = documents.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    share = sample_rows / max(marked.count(), 1)
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    return fit_field([row["text"] for row in chosen.select("text").toLocalIterator()])


def personal_data(documents: DataFrame, sample_rows: int = 4_000, certainty: float = 0.95) -> DataFrame:
    """Per document row: doc_id, counts and hash of the pattern spans, and all spans.

    Spans are written kind:start:end in code points with the end exclusive,
    ordered by start and then kind. Null and empty texts have none.
    """
    field = train_field(documents, sample_rows)

    def measure(text: str | None) -> tuple:
        base, spans = find_spans(field, text or "", certainty)
        counts = [sum(kind == k for _, kind, _ in base) for k in range(OTHER)]
        return (*counts, sha256(written(base).encode()).hexdigest(), written(spans))

    return map_texts(
        documents, measure, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )


def redactor(field: SkipChainField, certainty: float = 0.95) -> Callable[[str], str]:
    """A function that puts each entity's kind in angle brackets in its place."""

    def redact(text: str) -> str:
        parts, end = [], 0
        for start, kind, stop in find_spans(field, text, certainty)[1]:
            if start >= end:
                parts += [text[end:start], f"<{KINDS[kind]}>"]
            end = max(end, stop)
        return "".join(parts) + text[end:]

    return redact


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """All documents with their personal data replaced by its kind, other columns unchanged."""
    return rewrite_texts(documents, redactor(train_field(documents)))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
