"""Token files give back every id; the code and its decoding are checked on their own."""

from __future__ import annotations

import heapq
import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closingbell.llm import token_files
from closingbell.llm.token_files import HuffmanCode, code_lengths, read_token_files, write_token_files
from closingbell.session import work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def huffman_size(counts):
    """Total bits of an unlimited Huffman code: the sum of all merged weights."""
    heap, total = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        total += merged
        heapq.heappush(heap, merged)
    return total


def test_code_lengths_are_optimal_and_limited():
    source = random.Random(2)
    for size in (2, 3, 7, 40):
        counts = np.array([source.randint(1, 1000) for _ in range(size)])
        assert (code_lengths(counts) * counts).sum() == huffman_size(counts.tolist())
    steep = np.array([2**i for i in range(30)])
    for longest in (5, 8, 18):
        lengths = code_lengths(steep, longest)
        assert lengths.max() <= longest and (0.5**lengths).sum() == 1
    # Four symbols in two bits leave no choice, whatever their counts.
    assert code_lengths(np.array([1, 1, 1, 1000]), 2).tolist() == [2, 2, 2, 2]
    assert code_lengths(np.array([5])).tolist() == [1]
    with pytest.raises(ValueError):
        code_lengths(np.ones(5), 2)


@pytest.mark.parametrize("size", [1, 2, 511, 512, 513, 20_000])
def test_blocks_decode_to_their_ids(size):
    drawn = np.minimum(np.random.default_rng(size).zipf(1.3, size), 60_000).astype(np.int64)
    ids, counts = np.unique(drawn, return_counts=True)
    code = HuffmanCode(ids, code_lengths(counts))
    bits, checkpoints = code.encode(drawn)
    assert code.decode(bits, checkpoints, size).tolist() == drawn.tolist()
    assert len(checkpoints) == 8 * -(-size // token_files.STEP)


def test_files_hold_every_text_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 300)
    source = random.Random(8)
    odd = [None, "", " \n\t ", "Don't STOP", "café café ́x", "<|endoftext|> a<|endoftext|>b", "x y z", "\U0001f600" * 50, "ab" * 9000]
    texts = odd + [" ".join(source.choice("red Green blue's 12,5 (six) 你好").strip() or "w" for _ in range(200)) for _ in range(60)]
    rows = [(3 * i, text, "clash") for i, text in enumerate(texts)] + [(9, texts[3], "twice"), (None, "no key", "")]
    source.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    path = work_dir(spark, "test-tokens")
    write_token_files(documents, f"{path}/files", f"{path}/work", TOKENIZER, end=2)
    found = read_token_files(spark, f"{path}/files").withColumn("crc", F.crc32("ids")).orderBy("start").collect()

    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    expected = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    for row, (key, text, _) in zip(found, expected, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, row.crc) == (key, start, len(ids) // 4, crc32(ids))
        start += row.n_tokens


def test_a_word_is_encoded_once_with_any_punctuation_after_it(monkeypatch):
    encoder, asked = token_files.WordEncoder(TOKENIZER), []
    for name in ("learn_letters", "learn_any"):
        learn = getattr(encoder, name)
        monkeypatch.setattr(encoder, name, lambda words, learn=learn: asked.extend(words) or learn(words))
    # İ and שׁ are letters that the tokenizer turns into a letter and a mark.
    odd = [None, " ", "İ tree! ?? .a. über, שׁ!", "it's 5.5, <|endoftext|>. tree a$. b$", "שׁ שׁ. İ"]
    for texts in (["tree tree, tree.", "tree?!"], odd):
        found = encoder.encode(pa.array(texts), 2).to_pylist()
        expected = [[*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
    assert asked.count(b"tree") == 1 and b"tree," not in asked


def test_a_word_is_encoded_once_in_any_case_and_dropped_words_again(monkeypatch):
    encoder, asked = token_files.WordEncoder(TOKENIZER, most=4), []
    learn = encoder.learn_letters
    monkeypatch.setattr(encoder, "learn_letters", lambda words: asked.extend(words) or learn(words))
    for texts in (["Tree tree, TREE!"], ["tree über Über. one two three"], ["Three two", "", "one tree"], ["TREE über"]):
        found = encoder.encode(pa.array(texts), 2).to_pylist()
        expected = [[*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
        if len(texts[0]) == 16:
            assert asked == [b"tree"]
    assert asked.count(b"tree") == 2 and len(encoder.words) < 10


def test_pieces_hold_every_text_in_order(monkeypatch):
    monkeypatch.setattr(token_files, "PIECE_BYTES", 10)
    for texts in ([], [None], ["a" * 50], ["", "abcd", None, "a" * 35, "b", "c" * 9, "d" * 9, ""]):
        batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": pa.array(texts, pa.string())})
        pieces = [piece.column(1).to_pylist() for piece in token_files.text_pieces(batch)]
        assert sum(pieces, []) == texts
        assert all(sum(len(text or "") for text in piece[1:]) <= 10 for piece in pieces)


def test_an_empty_table_gives_empty_files(spark):
    path = work_dir(spark, "test-no-tokens")
    documents = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(documents, f"{path}/files", f"{path}/work", TOKENIZER, end=2)
    assert read_token_files(spark, f"{path}/files").collect() == []
