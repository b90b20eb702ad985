"""Byte-pair encoding of whole texts into token ids, and decoding ids back into token text.

The vocabulary file is a ``tokenizer.json`` of the kind with lower-cased words and an end-of-word
suffix. Text is put into NFC, lower-cased and cut into words; white space is dropped. A text with a
character newer than Python's Unicode tables is cut by the tokenizers library, whose tables are its own.

A corpus repeats most of its words, so each task merges a distinct word once and looks it up
afterwards. New words are merged together: their symbols lie in one flat array, each round finds
the rank of every adjacent pair by binary search over the sorted pair keys and merges the
lowest-ranked pair of every word at once.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.tables import read_table, text_slices

# Contractions, runs of letters, single digits, runs of anything else but white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
NO_MERGE = np.iinfo(np.int32).max


def _latin_words() -> re.Pattern:
    """The same for texts of Latin-1 characters only, which Python's own expressions cut faster."""
    of = lambda kind: "".join(re.escape(c) for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind)
    return re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{of('L')}]+|[{of('N')}]|[^\x09-\x0D\x20\x85\xA0{of('L')}{of('N')}]+")


LATIN_WORDS = _latin_words()


@cache
def unassigned() -> re.Pattern:
    """Finds a character that Python's Unicode tables do not have."""
    edges, last = [], False
    for code in range(sys.maxunicode + 2):
        now = code <= sys.maxunicode and unicodedata.category(chr(code)) == "Cn"
        if now != last:
            edges.append(code - last)
            last = now
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(edges[::2], edges[1::2])) + "]")


@dataclass
class Vocabulary:
    """Token texts by id and the merge table, the pairs sorted by their key. ``cutter`` is the file without its vocabulary."""

    tokens: np.ndarray
    special: dict[str, int]
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    cutter: str


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizer.json`` file; its size does not depend on the corpus."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = np.full(1 + max([*ids.values(), *special.values()]), "", dtype=object)
    for token, i in [*ids.items(), *special.items()]:
        tokens[i] = token
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    return Vocabulary(
        tokens, special,
        np.array([ids[s] for s in byte_symbols()], np.int64),
        np.array([ids[s + suffix] for s in byte_symbols()], np.int64),
        keys[order], order.astype(np.int32), np.array([ids[a + b] for a, b in pairs], np.int64),
        json.dumps({"version": spec["version"], "normalizer": spec["normalizer"], "pre_tokenizer": spec["pre_tokenizer"], "added_tokens": [],
                    "model": {"type": "BPE", "vocab": {}, "merges": []}}))


def _ranks(vocab: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    keys = left << 32 | right
    at = np.minimum(np.searchsorted(vocab.pair_keys, keys), len(vocab.pair_keys) - 1)
    return np.where(vocab.pair_keys[at] == keys, vocab.pair_ranks[at], NO_MERGE)


def merge_words(words: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after the other, and how many each word has. Words are not empty."""
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths) - 1
    symbols = vocab.byte_ids[data]
    symbols[ends] = vocab.last_byte_ids[data[ends]]
    owner = np.repeat(np.arange(len(words)), lengths)
    rank = np.full(len(symbols), NO_MERGE, np.int32)
    inner = np.flatnonzero(owner[:-1] == owner[1:])
    rank[inner] = _ranks(vocab, symbols[inner], symbols[inner + 1])
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(symbols)))
        going = lowest != NO_MERGE
        if not going.all():
            done.append((owner[~going], symbols[~going]))
            symbols, owner, rank, lowest = symbols[going], owner[going], rank[going], lowest[going]
        at = np.flatnonzero(rank == lowest)
        if not len(at):
            break
        # In a run of equal overlapping pairs (aaaa) the first, third, ... are merged.
        place = np.arange(len(at))
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        at = at[(place - run_start) % 2 == 0]
        symbols[at] = vocab.merged_ids[rank[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))
        symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
        changed = np.concatenate([at, at[at > 0] - 1])
        rank[changed] = NO_MERGE
        changed = changed[changed + 1 < len(symbols)]
        changed = changed[owner[changed] == owner[changed + 1]]
        rank[changed] = _ranks(vocab, symbols[changed], symbols[changed + 1])
    owner = np.concatenate([o for o, _ in done]) if done else np.empty(0, np.int64)
    symbols = np.concatenate([s for _, s in done]) if done else np.empty(0, np.int64)
    return symbols[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(words))


def _library_cut(cutter: str) -> Callable[[str], list[str]]:
    """Cuts texts into words with the tokenizers library."""
    library, values = Tokenizer.from_str(cutter), {symbol: b for b, symbol in enumerate(byte_symbols())}
    return lambda text: [bytes(map(values.__getitem__, word)).decode()
                         for word, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))]


class _Numbering(dict):
    """Numbers keys in order of first use."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts, remembering up to about ``max_words`` distinct words between calls.

    ``merge`` turns distinct words into ids: by default the batched merge rounds of this module.
    """

    def __init__(self, vocab: Vocabulary, max_words: int = 400_000, merge=merge_words):
        self.vocab, self.max_words, self.merge = vocab, max_words, merge
        self.library_cut = _library_cut(vocab.cutter)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocab.special)) + ")") if vocab.special else None
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbering()
        for content in self.vocab.special:
            self.numbers[(content,)]
        self.ids = np.array([*self.vocab.special.values()], np.int32)
        self.counts = np.ones(len(self.ids), np.int64)

    def _cut(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            if unassigned().search(text):
                return self.library_cut(text)
            # Each character is lower-cased on its own: a final capital sigma has no special form.
            return WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return LATIN_WORDS.findall(text.lower())

    def _words(self, text: str) -> list:
        # Special tokens are recognised in the raw text, before anything is lower-cased.
        if self.special and "<" in text and self.special.search(text):
            parts = self.special.split(text)
            return [w for k, part in enumerate(parts) for w in ([(part,)] if k % 2 else self._cut(part))]
        return self._cut(text)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the offset at which each begins (and the last ends)."""
        if len(self.numbers) > self.max_words:
            self._forget()
        known, coded = len(self.numbers), []
        for text in texts:
            coded.append(np.fromiter(map(self.numbers.__getitem__, self._words(text or "")), np.int32))
        if len(self.numbers) > known:
            fresh = [w.encode() for w in islice(reversed(self.numbers), len(self.numbers) - known)][::-1]
            ids, counts = self.merge(fresh, self.vocab)
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        words = np.concatenate(coded) if coded else np.empty(0, np.int32)
        counts = self.counts[words]
        before = np.concatenate([[0], np.cumsum(counts)])
        starts = (np.cumsum(self.counts) - self.counts)[words]
        ids = self.ids[np.repeat(starts - before[:-1], counts) + np.arange(before[-1])]
        return ids, before[np.concatenate([[0], np.cumsum([len(c) for c in coded], dtype=np.int64)])]


def decode(ids: np.ndarray, vocab: Vocabulary) -> str:
    """The token texts of the ids with a space between them, as a vocabulary without a decoder gives them."""
    return " ".join(vocab.tokens[ids].tolist())


def encode_texts(texts: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                 decoded: bool = False) -> DataFrame:
    """Encode every row's whole text: ``id_column``, ``ids`` (array of int) and, if asked for, ``decoded``.

    Rows stay in their partitions; nothing is shuffled. A null or empty text has no ids and decodes
    to an empty text. Repeated rows and null ids give a row each. Other columns are not carried along.
    """
    vocab = load_vocabulary(vocabulary)
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocab)
        for batch in text_slices(batches):
            ids, offsets = encoder.encode(batch.column("text").to_pylist())
            out = [batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))]
            if decoded:
                out.append(pa.array([decode(ids[a:b], vocab) for a, b in zip(offsets, offsets[1:])], pa.string()))
            yield pa.RecordBatch.from_arrays(out, names=["id", "ids", "decoded"][:len(out)])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * decoded
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, vocabulary: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Decode arrays of ids: ``id_column`` and ``decoded``. A null array decodes to an empty text."""
    vocab = load_vocabulary(vocabulary)
    rows = encoded.select(F.col(id_column).alias("id"), F.coalesce(ids_column, F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(np.asarray(ids.values), vocab) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], names=["id", "decoded"])

    return (rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, decoded string")
            .withColumnRenamed("id", id_column))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document: token count and SHA-256 of its ids and of its decoded text."""
    coded = encode_texts(read_table(spark, base_dir, "documents"), default_vocabulary_path(), decoded=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
