import os
import zlib
from fractions import Fraction

import numpy as np
from tokenizers import Tokenizer

from rivulet.llm import token_files
from rivulet.llm.bpe import default_vocabulary_path


def test_code_lengths_are_optimal_and_limited():
    assert token_files.code_lengths(np.array([5, 0, 9, 12, 13, 16, 45])).tolist() == [4, 0, 4, 3, 3, 3, 1]
    fibonacci = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    lengths = token_files.code_lengths(fibonacci, 5)
    assert lengths.max() == 5 and sum(Fraction(1, 2 ** int(n)) for n in lengths) == 1
    assert token_files.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_packed_ids_come_back():
    draw = np.random.default_rng(1)
    for count in (0, 1, 255, 256, 257, 5000, 70_000):
        ids = np.minimum(draw.geometric(0.001, count), 49_000).astype(np.int32)
        code = token_files.Code(token_files.code_lengths(np.bincount(ids, minlength=3)))
        payload, offsets = code.pack(ids)
        if count:
            assert code.unpack(payload, offsets, count).tolist() == ids.tolist()


def test_files_hold_every_document_in_order(spark, data_root):
    base = os.path.join(data_root, "odd")
    library = Tokenizer.from_file(default_vocabulary_path())
    got = {r.doc_id: r for r in token_files.token_file_checksums(spark, base).collect()}
    start = 0
    for r in spark.read.parquet(f"{base}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(got[r.doc_id]) == (r.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_odd_rows(spark, tmp_path):
    rows = spark.createDataFrame([(None, None, 1), (3, "", 2), (3, "", 2)], "doc_id long, text string, ids int")
    for name, some in (("some", rows), ("none", rows.limit(0))):
        token_files.write_token_files(some, f"{tmp_path}/{name}", default_vocabulary_path())
        got = token_files.read_token_files(spark, f"{tmp_path}/{name}").orderBy("start").collect()
        assert [(r.doc_id, r.start, bytes(r.ids)) for r in got] == (
            [(None, 0, b"\1\0\0\0"), (3, 1, b"\1\0\0\0"), (3, 2, b"\1\0\0\0")] if name == "some" else [])
