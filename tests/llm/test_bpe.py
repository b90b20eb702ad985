import hashlib
import os
import random
import sys
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from rivulet.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.load_vocabulary(bpe.default_vocabulary_path()))


def check(encoder, library, texts):
    ids, offsets = encoder.encode(texts)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids[a:b].tolist() == want, text
        assert bpe.decode(ids[a:b], encoder.vocab) == library.decode(want, skip_special_tokens=False)


def test_odd_texts_match_the_tokenizers_library(encoder, library):
    check(encoder, library, [
        None, "", "  \n\t ", "It's they'll 'side !'s ''s", "aaaaaaa aaaa aaa aa", "ΟΔΟΣ ὈΔΥΣΣΕΎΣ", "İstanbul ß ẞ ŉ",
        "<|endoftext|>a<|STARTOFTEXT|> <|startoftext|><|endoftext|", "café ́x", "12345 ½ ٣", "a\x85b\x1cc​d　e",
        "😀👩‍👩‍👧 漢字", "x" * 5000, "thth" * 3000, "!" * 3000, "\x00\x01"])


def test_every_character_matches_the_tokenizers_library(encoder, library):
    marks = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) != "Cs"]
    check(encoder, library, [f"a{c}b {c}" for c in marks])


def test_random_words_match_after_the_cache_was_emptied(library):
    encoder = bpe.Encoder(bpe.load_vocabulary(bpe.default_vocabulary_path()), max_words=50)
    draw = random.Random(5)
    for _ in range(20):
        check(encoder, library, ["".join(draw.choice("aeinrst'h 1.é") for _ in range(80)) for _ in range(20)])


def test_encode_texts_handles_odd_rows(spark, library):
    rows = [(1, "Hello there", "x"), (1, "Hello there", "x"), (None, None, None), (2, "", "y")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = bpe.default_vocabulary_path()
    coded = bpe.encode_texts(texts, path, decoded=True)
    got = sorted((r.doc_id or 0, r.ids, r.decoded) for r in coded.collect())
    hello = library.encode("Hello there", add_special_tokens=False).ids
    assert got == [(0, [], ""), (1, hello, "hello</w> there</w>"), (1, hello, "hello</w> there</w>"), (2, [], "")]
    back = bpe.decode_ids(coded, path)
    assert sorted(r.decoded for r in back.collect()) == ["", "", "hello</w> there</w>", "hello</w> there</w>"]
    assert bpe.encode_texts(texts.limit(0), path).collect() == []


def test_digests_of_documents(spark, data_root, library):
    base = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = bpe.token_digests(spark, base).collect()
    assert {r.doc_id for r in got} == set(texts) and len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_merge_words_of_nothing(encoder):
    ids, counts = bpe.merge_words([], encoder.vocab)
    assert len(ids) == len(counts) == 0 and ids.dtype == np.int32
