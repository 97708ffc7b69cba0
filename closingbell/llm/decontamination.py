"""Find benchmark passages in documents by the q-gram lemma.

If a region of a text matches a passage of m characters with at most k edits,
the two share at least m + 1 - (k + 1) * q of the passage's q-grams, and these
lie on diagonals (text offset - passage offset) at most k apart. Shared q-grams
are therefore counted in overlapping bands of diagonals; only bands that reach
the bound are aligned, within the band, to get the true number of edits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.text import expand_texts, filter_texts, utf8

Q = 12
SPREAD = np.uint64(0x9E3779B97F4A7C15)
SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
FILTER_BITS = np.uint64(64 - 22)
#: Bytes of a text that are searched at once.
STRETCH = 1 << 18
#: Characters of the parts that longer passages are also searched by, so that a copied half is found.
PART = 120
#: Case and white space do not distinguish texts: A-Z become a-z, white space becomes a space.
FOLD = bytes(32 if code in b"\t\n\r\x0b\x0c" else code + 32 if 65 <= code <= 90 else code for code in range(256))


def grams(data: bytes) -> np.ndarray:
    """A 64-bit hash of the 12 bytes from each position on."""
    count = len(data) - Q + 1
    if count < 1:
        return np.empty(0, np.uint64)
    eights = np.empty(count + 4, np.uint64)
    for shift in range(min(8, count + 4)):
        part = np.frombuffer(data, "<u8", (len(data) - shift) // 8, shift)
        eights[shift::8] = part[: len(eights[shift::8])]
    return (eights[:count] * SPREAD) ^ (eights[4:] * SECOND)


@dataclass
class PassageIndex:
    """Q-grams of a block of passages, sorted, with their passage and offset.

    Passages from number `len(needed)` on are looked for as they are.
    """

    items: list
    texts: list[bytes]
    edits: np.ndarray
    needed: np.ndarray
    keys: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    seen: np.ndarray


def build_index(passages: list[tuple[object, str | None]], edit_rate: float) -> PassageIndex:
    """Index the q-grams that occur once in their passage; repeated ones tell nothing about the place.

    The edit budget is `edit_rate` of the length, lowered where needed so that
    a match always shares a q-gram: each edit spoils Q of them at most. Passages
    without such q-grams (very short, or one phrase over and over) must match
    exactly, as whole words.
    """
    found = [(item, data) for item, text in passages if (data := utf8(text).translate(FOLD).strip())]
    single = []
    for item, data in found:
        values, first, times = np.unique(grams(data), return_index=True, return_counts=True)
        single.append((item, data, values[times == 1], first[times == 1]))
    kept = [one for one in single if len(one[2])]
    plain = [one for one in single if not len(one[2])]
    known = np.array([len(values) for _, _, values, _ in kept], np.int64)
    edits = np.array([int(edit_rate * len(data)) for _, data, _, _ in kept], np.int64)
    edits = np.minimum(edits, np.maximum(known - 1, 0) // Q)
    keys = np.concatenate([np.empty(0, np.uint64), *(values for _, _, values, _ in kept)])
    offset = np.concatenate([np.empty(0, np.int64), *(first for _, _, _, first in kept)])
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(1 << 22, bool)
    seen[(keys * SPREAD) >> FILTER_BITS] = True
    return PassageIndex(
        [one[0] for one in kept + plain], [one[1] for one in kept + plain], edits, known - edits * Q,
        keys[order], np.repeat(np.arange(len(kept)), known)[order], offset[order].astype(np.int64), seen,
    )


def align(passage: bytes, text: bytes, diagonal: int, width: int) -> tuple[int, int, int]:
    """Fewest edits between the passage and a stretch of text, with the stretch's start and end.

    Only cells within `width` of the diagonal are filled. The stretch may start
    and end anywhere in the band.
    """
    exact = text.find(passage, max(diagonal - width, 0), diagonal + width + len(passage))
    if exact >= 0:
        return 0, exact, exact + len(passage)
    far = len(passage) + 1
    columns = np.arange(2 * width + 1)
    inside = diagonal - width + columns
    cost = np.where((inside >= 0) & (inside <= len(text)), 0, far)
    start = inside.copy()
    padded = np.frombuffer(text, np.uint8)
    for row, letter in enumerate(passage):
        at = inside + row
        valid = (at >= 0) & (at < len(text))
        differs = np.where(valid, padded[np.clip(at, 0, len(text) - 1)] != letter, far)
        skip = np.append(cost[1:] + 1, far)
        other = np.append(start[1:], 0)
        step = cost + differs
        came = np.where(step <= skip, start, other)
        step = np.minimum(step, skip)
        # A skipped text character moves one column right for one edit.
        lowest = np.minimum.accumulate((step - columns) * (4 * width + 4) + columns)
        best = lowest % (4 * width + 4)
        cost, start = step[best] + columns - best, came[best]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), int(inside[end]) + len(passage)


def find_passages(index: PassageIndex, text: str | None) -> list[tuple[int, int, int, int]]:
    """(passage, edits, start, end) of the best match of each passage in the text.

    Offsets count bytes of the UTF-8 text. Equal matches give the first one.
    Long texts are read in stretches that overlap by more than a passage, which
    bounds the matches held at once.
    """
    data = utf8(text).translate(FOLD)
    longest = 2 * max(map(len, index.texts), default=0)
    found: dict[int, tuple[int, int, int]] = {}
    for at in range(0, max(len(data), 1), STRETCH):
        for item, (edits, start, end) in find_near(index, data[at : at + STRETCH + longest], longest).items():
            match = edits, start + at, end + at
            found[item] = min(match, found.get(item, match))
    for item in range(len(index.needed), len(index.texts)):
        passage, start = index.texts[item], -1
        while (start := data.find(passage, start + 1)) >= 0:
            end = start + len(passage)
            if not (data[start - 1 : start].isalnum() or data[end : end + 1].isalnum()):
                found[item] = 0, start, end
                break
    return [(item, *match) for item, match in found.items()]


def find_near(index: PassageIndex, data: bytes, longest: int) -> dict[int, tuple[int, int, int]]:
    """The best match of each indexed passage in a stretch of text: edits, start and end."""
    hashes = grams(data)
    positions = np.flatnonzero(index.seen[(hashes * SPREAD) >> FILTER_BITS])
    if not len(index.needed) or len(positions) < index.needed.min():
        return {}
    hashes = hashes[positions]
    first = np.searchsorted(index.keys, hashes)
    count = np.searchsorted(index.keys, hashes, "right") - first
    total = int(count.sum())
    if not total:
        return {}
    entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(total)
    owner = index.owner[entry]
    diagonal = np.repeat(positions, count) - index.offset[entry]
    # Bands of 2 * width diagonals start every `width`, so any k + 1 neighbours share a band.
    width = index.edits[owner] + 1
    reach = len(data) + longest + 1
    # Bands are numbered within their passage.
    low = (diagonal + longest) // width
    bands = np.concatenate([owner * 2 * reach * 2 + low, owner * 2 * reach * 2 + low - 1])
    bands, where, hits = np.unique(bands, return_index=True, return_counts=True)
    found: dict[int, tuple[int, int, int]] = {}
    for place, hit in zip((where % total).tolist(), hits.tolist()):
        item = int(owner[place])
        if hit < index.needed[item] or found.get(item, (1,))[0] == 0:
            continue
        budget = int(index.edits[item])
        match = align(index.texts[item], data, int(diagonal[place]), 2 * budget + 2)
        if match[0] <= budget:
            found[item] = min(match, found.get(item, match))
    return found


def with_parts(text: str) -> list[str]:
    """A passage and, if it is long, its overlapping parts: from its start, every half part on, and up to its end.

    Parts that mostly repeat themselves, such as ruled lines, are left out: they
    occur in texts that copy nothing.
    """
    last = len(text) - PART
    parts = [text[at : at + PART] for at in [*range(0, last, PART // 2), last]] if last > 0 else []
    return [text, *(part for part in parts if 2 * len(np.unique(grams(utf8(part).translate(FOLD)))) > PART)]


def find_items(index: PassageIndex, text: str | None) -> list[tuple[int, int, int, int]]:
    """The matches of `find_passages`, one for each item: its whole passage if found, else its best part."""
    best: dict[object, tuple[tuple, tuple]] = {}
    for match in find_passages(index, text):
        item, rank = index.items[match[0]], (-len(index.texts[match[0]]), *match[1:])
        best[item] = min((rank, match), best.get(item, (rank, match)))
    return [match for _, match in best.values()]


def passage_blocks(benchmark: DataFrame, edit_rate: float, block_bytes: int) -> list[PassageIndex]:
    """Indexes of the distinct passages and their parts, each over about `block_bytes` of passages at most.

    Their items are pairs of a passage's number in the block and its item_id.
    """
    passages = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    size = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for block in range(blocks):
        rows = passages.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        parts = [((number, row["item_id"]), part) for number, row in enumerate(rows) for part in with_parts(row["text"])]
        found.append(build_index(parts, edit_rate))
    return found


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06, block_bytes: int = 4_000_000
) -> DataFrame:
    """One row per document row and passage found in it: doc_id, item_id, edits, start and end.

    A passage counts as found when a stretch of the text matches it, or a part of
    120 characters of it, with edits of at most `edit_rate` of that length; start and
    end are byte offsets of the whole passage or else of the best part. The
    benchmark is indexed in blocks of bounded size, one pass over the documents
    each. Passages of under 12 bytes are found as whole words, without edits. Null
    and empty texts hold no passage.
    """
    spark = documents.sparkSession
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    parts = []
    for index in passage_blocks(benchmark, edit_rate, block_bytes):
        items = spark.createDataFrame([(at, item) for at, (_, item) in enumerate(index.items)], f"passage int, item_id {item_type}")
        matches = expand_texts(documents, partial(find_items, index), "passage int, edits int, start int, end int")
        parts.append(matches.join(F.broadcast(items), "passage").select("doc_id", "item_id", "edits", "start", "end"))
    return reduce(DataFrame.unionAll, parts)


def drop_leaks(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for index in passage_blocks(benchmark, edit_rate, 4_000_000):
        documents = filter_texts(documents, lambda text, index=index: not find_passages(index, text))
    return documents


def leaked_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages found in the documents of the corpus."""
    return find_leaks(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
