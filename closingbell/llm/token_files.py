"""Token-id files: Huffman-coded blocks of whole documents in key order.

Ids are coded with one canonical Huffman code, built from their counts over the
whole corpus and limited in length so that a table lookup decodes one id. A
block holds whole documents, stands alone, and records the bit at which every
512th id begins; decoding follows all of these points at once.

A folder of token files has two tables: `codes` (id, length), from which the
code is rebuilt, and `blocks`. Both are written by Spark, so that any shared
store works and a lost executor's part is simply written again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from closingbell.session import work_dir

#: Longest code word in bits; the decoding table has two to this power entries.
LONGEST = 18
#: Ids between two recorded bit offsets.
STEP = 512
#: A block is closed once it holds this many ids; a longer text has its own block.
BLOCK_IDS = 1 << 20
#: Text that is encoded at once.
PIECE_BYTES = 1 << 24
#: Punctuation that often follows a word.
MARKS = ".,;:!?"


class WordEncoder:
    """Encodes texts word by word and remembers the words that keep coming back.

    It suits tokenizers that never join characters across white space. The
    result then equals encoding the whole text. About `most` words are held; the
    older half of them then drops out.

    Where the tokenizer parts letters from the punctuation after them, words are
    put together from these two pieces, so that `word`, `word,` and `word.` are
    encoded once.
    """

    def __init__(self, path: str, most: int = 1_000_000) -> None:
        # Spark runs one task on each core, so threads of the tokenizer would only compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        self.most = most
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self.closing[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        splitter = self.tokenizer.pre_tokenizer
        self.parts = bool(suffix and splitter) and all(
            [piece for piece, _ in splitter.pre_tokenize_str(f"ab{mark}")] == ["ab", mark] for mark in MARKS
        )
        # Words of a to z that the tokenizer neither changes nor splits need only its merges.
        self.merges = None
        normal, letters = self.tokenizer.normalizer, ascii_lowercase
        if self.parts and normal and normal.normalize_str(letters + letters.upper()) == letters + letters:
            if [piece for piece, _ in splitter.pre_tokenize_str(letters)] == [letters]:
                self.merges = Tokenizer.from_file(path)
                self.merges.normalizer, self.merges.pre_tokenizer = None, CharDelimiterSplit(" ")

    def learn_letters(self, words: list[bytes]) -> pa.Array | None:
        """Encode words of letters as one text and cut it after each id that closes a word.

        Each word has such an id. If there are more of them than words, the cuts are unknown and nothing is returned.
        """
        text = b" ".join(words).decode()
        tokenizer = self.merges if self.merges and text.isascii() and text.islower() else self.tokenizer
        found = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        ids = np.array(found.ids, "<u4")
        cuts = np.flatnonzero(self.closing[ids]) + 1
        if len(cuts) != len(words) or cuts[-1] != len(ids):
            return None
        return cut_ids(ids, np.append(0, cuts))

    def learn_any(self, words: list[bytes]) -> pa.Array:
        """Encode any words in one call and cut the result where each word begins."""
        found = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        cuts = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1))
        return cut_ids(np.array(found.ids, "<u4"), cuts)

    def look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word; those not known yet are encoded."""
        at = pc.index_in(words, value_set=self.words)
        places, missing = at.fill_null(0).to_numpy().copy(), np.flatnonzero(at.is_null())
        new = words.take(missing)
        letters = pc.and_(pc.utf8_is_alpha(new), self.parts).to_numpy(zero_copy_only=False)
        plain = letters & pc.string_is_ascii(new).to_numpy(zero_copy_only=False)
        for kind in (plain, letters & ~plain, ~letters):
            some = new.filter(kind)
            places[missing[kind]] = len(self.words) + np.arange(len(some))
            listed, learned = some.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist(), []
            for group in (listed[start : start + 1000] for start in range(0, len(listed), 1000)):
                found = self.learn_letters(group) if letters[kind][0] else None
                learned.append(self.learn_any(group) if found is None else found)
            self.words, self.ids = pa.concat_arrays([self.words, some]), pa.concat_arrays([self.ids, *learned])
        return self.ids.take(places)

    def ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of different words, as little-endian 32-bit integers."""
        if not self.parts:
            return self.look_up(words)
        stems = pc.utf8_rtrim(words, MARKS)
        letters = pc.utf8_is_alpha(stems)
        ended = np.flatnonzero(pc.and_(letters, pc.less(pc.binary_length(stems), pc.binary_length(words))))
        marks = pc.replace_substring_regex(words.take(ended), f"^.*[^{MARKS}]", "").dictionary_encode()
        listed = pc.if_else(letters, pc.ascii_lower(stems) if self.merges else stems, words).dictionary_encode()
        found = self.look_up(pa.concat_arrays([listed.dictionary, marks.dictionary]))
        place, mark = listed.indices.to_numpy().copy(), len(listed.dictionary) + marks.indices.to_numpy()
        # A stem that is more than one piece may end in an accent, which the tokenizer joins to punctuation.
        ids = np.frombuffer(b"".join(found.to_numpy(zero_copy_only=False)), "<u4")
        closed = np.append(0, np.cumsum(self.closing[ids]))
        ends = np.append(0, np.cumsum(pc.binary_length(found).to_numpy() // 4))
        whole = ended[(np.diff(closed[ends]) != 1)[place[ended]]]
        joined = pc.binary_join_element_wise(found.take(place[ended]), found.take(mark), b"")
        place[ended] = len(found) + np.arange(len(ended))
        place[whole] = len(found) + len(ended) + np.arange(len(whole))
        rest = [self.look_up(words.take(whole))] if len(whole) else []
        return pa.concat_arrays([found, joined, *rest]).take(place)

    def encode(self, texts: pa.Array, end: int) -> pa.Array:
        """The ids of each text and then `end`, as little-endian 32-bit integers."""
        if len(self.words) > self.most:
            half = len(self.words) // 2
            self.words, self.ids = (pa.concat_arrays([held.slice(half)]) for held in (self.words, self.ids))
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        listed = split.flatten().dictionary_encode()
        found = pa.concat_arrays([self.ids_of(listed.dictionary), pa.array([end.to_bytes(4, "little")])])
        # `end` is one more word, put after the last one of each text.
        ends = np.cumsum(split.value_lengths().to_numpy())
        written = found.take(np.insert(listed.indices.to_numpy(), ends, len(found) - 1))
        offsets = np.frombuffer(written.buffers()[1], np.int32)[np.append(0, ends + np.arange(1, len(texts) + 1))]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), written.buffers()[2]])


def cut_ids(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The 32-bit ids between each two cuts as one binary value."""
    offsets = (4 * cuts).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


@lru_cache(maxsize=1)
def word_encoder(path: str, work: str) -> WordEncoder:
    """One encoder for each worker process and folder `work`: words of one corpus don't stay for the next."""
    return WordEncoder(path)


def text_pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Even slices of a batch (key, text) with about PIECE_BYTES of text at most; a longer text is not cut."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64)
    total = int(ends[-1]) + 1 if len(ends) else 1
    cuts = np.flatnonzero(np.diff(ends * -(-total // PIECE_BYTES) // total)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(ends)]):
        yield batch.slice(start, end - start)


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Length of the code word of each symbol, by package-merge: the least total size within `longest` bits.

    All counts are positive. A single symbol gets one bit.
    """
    size = len(counts)
    if size < 2:
        return np.ones(size, np.int64)
    if size > 1 << longest:
        raise ValueError(f"{size} ids do not fit code words of {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    merged, levels = leaves, []
    for level in range(longest):
        if level:
            pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
            merged = np.concatenate([leaves, pairs])
        place = np.argsort(merged, kind="stable")
        merged = merged[place]
        levels.append(place < size)
    lengths, taken = np.zeros(size, np.int64), 2 * size - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class HuffmanCode:
    """A canonical code: shorter words first, equal lengths by ascending id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids, np.int64)[order], np.asarray(lengths, np.int64)[order]
        room = np.int64(1) << (LONGEST - lengths)
        top = int(ids.max()) + 1 if len(ids) else 0
        self.lengths = np.zeros(top, np.int64)
        self.lengths[ids] = lengths
        self.words = np.zeros(top, np.uint64)
        self.words[ids] = (np.cumsum(room) - room).astype(np.uint64) << np.uint64(64 - LONGEST)
        # Each table entry holds the id and the length of the word that the next bits begin with.
        self.table = np.zeros(1 << LONGEST, np.int64)
        self.table[: int(room.sum())] = np.repeat(ids << 6 | lengths, room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The code words end to end, and the bit offset of every STEP-th one."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        offsets = ends - lengths
        cell = offsets >> 5
        shifted = self.words[ids] >> (offsets & 31).astype(np.uint64)
        cells = int(ends[-1] >> 5) + 2
        # Bits of different words never overlap and sums stay below 2^32, so adding them as floats is exact.
        packed = np.bincount(cell, shifted >> np.uint64(32), cells)
        packed += np.bincount(cell + 1, shifted & np.uint64(0xFFFFFFFF), cells)
        return packed.astype(">u4").tobytes(), offsets[::STEP].astype("<u8").tobytes()

    def decode(self, bits: bytes, checkpoints: bytes, count: int) -> np.ndarray:
        """The `count` ids of a block, read from all checkpoints side by side."""
        cells = np.frombuffer(bits, ">u4").astype(np.uint64)
        pairs = cells[:-1] << np.uint64(32) | cells[1:]
        at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
        found = np.empty((min(STEP, count), len(at)), "<u4")
        for row in found:
            cell = np.minimum(at >> 5, len(pairs) - 1)
            ahead = pairs[cell] << (at & 31).astype(np.uint64) >> np.uint64(64 - LONGEST)
            entry = self.table[ahead.astype(np.int64)]
            row[:] = entry >> 6
            at += entry & 63
        return found.T.ravel()[:count]


def write_token_files(documents: DataFrame, path: str, work: str, tokenizer: str, end: int, key: str = "doc_id") -> None:
    """Encode all texts, each followed by the id `end`, and write them to `path` in ascending order of `key`.

    Null and empty texts hold the end id alone. Rows with equal keys are all
    written, in an order that their texts decide; null keys come first. Other
    columns are not read. Encoded texts are written under `work` once.
    """
    spark = documents.sparkSession
    order = [F.col(key), F.xxhash64("text"), F.col("row")]
    texts = documents.select(key, F.col("text").cast("string")).withColumn("row", F.monotonically_increasing_id())
    ranges = texts.repartitionByRange(*order).sortWithinPartitions(*order).select(key, "text")
    key_type = texts.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in (piece for whole in batches for piece in text_pieces(whole)):
            ids = word_encoder(tokenizer, work).encode(batch.column(1), end)
            sizes = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            columns = [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts), ids]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "part", "start", "ids"])

    encoded = ranges.mapInArrow(encode, f"{key} {key_type}, part int, start long, ids binary")
    encoded.write.option("compression", "zstd").parquet(f"{work}/encoded")
    encoded = spark.read.parquet(f"{work}/encoded")

    counts = encoded.select("ids").mapInArrow(count_ids, "id int, count long").groupBy("id").agg(F.sum("count")).toArrow()
    ids, totals = (column.to_numpy() for column in counts.columns)
    lengths = code_lengths(totals)
    listed = pa.table({"id": pa.array(ids, pa.int32()), "length": pa.array(lengths, pa.int32())})
    spark.createDataFrame(listed).coalesce(1).write.parquet(f"{path}/codes")
    code = HuffmanCode(ids, lengths)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, start, keys, texts in whole_blocks(batches):
            bits, checkpoints = code.encode(np.frombuffer(b"".join(texts), "<u4"))
            columns = {
                "part": pa.array([part], pa.int32()),
                "start": pa.array([start], pa.int64()),
                "keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                "lengths": pa.array([[len(text) // 4 for text in texts]], pa.list_(pa.int32())),
                "checkpoints": pa.array([checkpoints]),
                "bits": pa.array([bits]),
            }
            yield pa.RecordBatch.from_pydict(columns)

    shape = f"part int, start long, keys array<{key_type}>, lengths array<int>, checkpoints binary, bits binary"
    encoded.mapInArrow(pack, shape).write.parquet(f"{path}/blocks")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Array, list[bytes]]]:
    """Runs of documents (part, start, keys, ids) that follow each other in one part, closed at BLOCK_IDS."""
    part, start, size, keys, texts, kind = -1, 0, 0, [], [], None
    for batch in batches:
        kind = batch.column(0).type
        for at in range(batch.num_rows):
            key, one_part, one_start, ids = (column[at].as_py() for column in batch.columns)
            if texts and (size >= BLOCK_IDS or (one_part, one_start) != (part, start + size)):
                yield part, start, pa.array(keys, kind), texts
                keys, texts = [], []
            if not texts:
                part, start, size = one_part, one_start, 0
            keys.append(key)
            texts.append(ids)
            size += len(ids) // 4
    if texts:
        yield part, start, pa.array(keys, kind), texts


def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, count) of the ids in one task; at most one row per id of the vocabulary."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            ids = b"".join(batch.column(0).slice(at, 256).to_numpy(zero_copy_only=False))
            found = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["id", "count"])


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document of the files: its key, start (ids before it), n_tokens and ids (little-endian 32-bit integers)."""
    codes = spark.read.parquet(f"{path}/codes").toArrow()
    code = HuffmanCode(*(codes.column(name).to_numpy() for name in ("id", "length")))
    packed = spark.read.parquet(f"{path}/blocks")
    key_type = packed.schema["keys"].dataType.elementType.simpleString()
    sizes = packed.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    parts = sorted((row["part"], row["ids"]) for row in sizes.collect())
    before = dict(zip((part for part, _ in parts), accumulate((ids for _, ids in parts), initial=0)))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(at, 1) for batch in batches for at in range(batch.num_rows)):
            part, start, lengths, checkpoints, bits = (block.column(i)[0].as_py() for i in (0, 1, 3, 4, 5))
            ends = np.cumsum(np.array(lengths, np.int64))
            raw = code.decode(bits, checkpoints, int(ends[-1])).tobytes()
            starts = ends - lengths
            for at in range(0, len(ends), 512):
                spans = list(zip((4 * starts[at : at + 512]).tolist(), (4 * ends[at : at + 512]).tolist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column(2)[0].values.slice(at, len(spans)),
                        pa.array(starts[at : at + 512] + start + before[part]),
                        pa.array(ends[at : at + 512] - starts[at : at + 512]),
                        pa.array([raw[a:b] for a, b in spans], pa.binary()),
                    ],
                    names=[key, "start", "n_tokens", "ids"],
                )

    return packed.select("part", "start", "keys", "lengths", "checkpoints", "bits").mapInArrow(
        unpack, f"{key} {key_type}, start long, n_tokens long, ids binary"
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole corpus as token files, read them back, and give each document's place and checksum."""
    folder = work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(documents, f"{folder}/files", f"{folder}/work", tokenizer, end=2)
    found = read_token_files(spark, f"{folder}/files")
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
