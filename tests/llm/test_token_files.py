"""Token files, rearranged documents and vector codes against plain versions, on small rows made up for the tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm import fill_in_middle, token_files, vector_codes
from fleetlens.llm.tokens import VOCABULARY, TextEncoder


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain_ids(tokenizer, text, end_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


ODD_TEXTS = ["", None, "a", "don't  stop\n\n now", "<|endoftext|> x<|endoftext|>", "é中文😀́\x85　z", "tail   ", "0123 " * 50]


def test_texts_have_the_ids_of_the_tokenizer_file(tokenizer):
    encoder = TextEncoder(os.environ["TOKENIZER_DIR"])
    for text in [*ODD_TEXTS, "a" + " " * 1_200_000 + "b"]:
        assert encoder.encode(text, 2).tolist() == plain_ids(tokenizer, text, 2)


@settings(max_examples=30, deadline=None)
@given(st.integers(0, 2**32), st.integers(0, 300_000), st.floats(0.5, 8))
def test_coded_tokens_decode_to_themselves(seed, count, skew):
    rng = np.random.default_rng(seed)
    ids = (VOCABULARY * rng.random(count) ** skew).astype(np.int64)
    table = token_files.frequency_table(np.bincount(ids[: count // 2], minlength=VOCABULARY))  # half of the ids may be unseen
    assert int(table.share.sum()) == 1 << 20 and table.share.min() >= 1
    words, before, states = token_files.encode_tokens(table, ids)
    assert (token_files.decode_tokens(table, count, words, before, states) == ids).all()


def test_skewed_tokens_take_little_more_than_their_entropy():
    ids = np.random.default_rng(1).geometric(0.2, 1_000_000)
    counts = np.bincount(ids, minlength=VOCABULARY)
    share = counts[counts > 0] / len(ids)
    size = len(token_files.pack_block(token_files.frequency_table(counts), 0, 0, [(1, ids)]))
    assert size < 1.1 * len(ids) * -(share * np.log2(share)).sum() / 8


def test_a_changed_block_is_refused():
    table = token_files.frequency_table(np.ones(VOCABULARY, dtype=np.int64))
    (block,) = token_files._blocks(memoryview(token_files.pack_block(table, 3, 5, [(7, np.arange(9)), (None, np.arange(2))]) + b"\n"))
    group, start, docs = token_files.unpack_block(table, block)
    assert (group, start, [(i, t.tolist()) for i, t in docs]) == (3, 5, [(7, list(range(9))), (None, [0, 1])])
    changed = bytearray(block)
    changed[60] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_files.unpack_block(table, memoryview(changed))


def test_files_hold_every_document_in_order(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 300)  # so that the documents fill many blocks and files
    rows = [(k * 7 % 101, ODD_TEXTS[k % 8], k) for k in range(100)] + [(None, "no id", 0), (5, "an id twice", 0), (5, "an id twice", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(5)
    token_files.write_token_files(spark, docs, f"{tmp_path}/tokens", os.environ["TOKENIZER_DIR"], 2)
    found = token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    at = 0
    for r in found:
        assert (r.start, r.n_tokens) == (at, len(r.token_bytes) // 4)
        at += r.n_tokens
    ids = lambda text: np.array(plain_ids(tokenizer, text, 2), "<u4").tobytes()
    assert sorted((r.doc_id or -1, zlib.crc32(r.token_bytes)) for r in found) == sorted((r[0] or -1, zlib.crc32(ids(r[1]))) for r in rows)


def test_files_of_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(spark, docs, f"{tmp_path}/tokens", os.environ["TOKENIZER_DIR"], 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/tokens").count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 400), max_size=3000), st.integers(1, 5))
def test_rank_index_gives_every_offset(steps, times):
    offsets = np.concatenate(([0], np.cumsum(np.array(steps * times, dtype=np.int64)))).astype(np.int64)
    index = fill_in_middle.fit_rank_index(offsets)
    assert [index.offset(k) for k in range(len(offsets))] == offsets.tolist()


def plain_rearranged(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or h[2] % 100 >= 90 or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if h[3] % 100 < 20 else "psm", len(prefix), len(middle), output


def test_documents_are_rearranged_and_restored(spark):
    texts = [*ODD_TEXTS, "has a <M> mark", "<P", "M><", "\x00 zero", "one two " * 30_000, "wide" * 50_000 + " end"]
    rows = [(k, texts[k % len(texts)], "x") for k in range(300)] + [(None, "no id", "x"), (3, "an id twice", "x")]
    found = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    found = found.withColumn("restored", fill_in_middle.restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r) for r in found))) == sorted(repr((i, *plain_rearranged(i, text), text or "")) for i, text, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def plain_codes(vectors):
    """Codes, errors and codebooks of an integer matrix whose rows stand in the order of their ids."""
    width, codes, errors, books = vectors.shape[1] // 4, [], 0, []
    for k in range(4):
        part = vectors[:, k * width : (k + 1) * width]
        book = part[:256].copy()
        distances = lambda: ((part[:, None] - book[None]) ** 2).sum(axis=2)
        for _ in range(4):
            nearest = distances().argmin(axis=1)
            for entry in set(nearest.tolist()):
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(distances().argmin(axis=1))
        errors = errors + distances().min(axis=1)
        books.append(book)
    return [bytes(c) for c in zip(*(c.tolist() for c in codes), strict=True)], errors.tolist(), np.stack(books)


@pytest.mark.parametrize("spread", [0.01, 3.0, 4000.0])  # few distinct parts; many; distances beyond 32 bits
def test_vector_codes_equal_a_plain_version(spark, spread):
    rng = np.random.default_rng(4)
    values = rng.normal(0, spread, (700, 12)).astype(np.float32).astype(float)
    values[500:] = values[7]  # a third of all vectors are the same
    rows = [(k, v.tolist(), k % 3 if k % 5 else None, "x") for k, v in enumerate(values)]
    odd = [(900, None, 1, "x"), (901, [None] * 12, 1, "x"), (902, [float("nan")] * 12, 1, "x"), (903, [float("inf")] + [0.0] * 11, 1, "x"), (904, [1.0], 1, "x"), (None, [0.0] * 12, 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, label int, codes string").repartition(5)
    books = vector_codes.learn_codebooks(table)
    found = vector_codes.encode_vectors(table, books).orderBy("vec_id").collect()
    codes, errors, entries = plain_codes(np.floor(1024 * values).astype(np.int64))
    assert (books.entries == entries).all()
    assert [(r.vec_id, bytes(r.codes), r.error, r.label) for r in found] == [(k, codes[k], errors[k], None if rows[k][2] is None else str(rows[k][2])) for k in range(700)]


def test_vector_codes_of_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, vector array<double>, label int")
    assert vector_codes.encode_vectors(table, vector_codes.learn_codebooks(table)).count() == 0
