"""Language of texts from several kinds of evidence, fused by Bayes' rule.

* The text: how likely its byte trigrams are in each language.
* The declared language, which is right most of the time but not always.
* The host: how often its rows declare each language, smoothed towards its address suffix, and that towards
  the whole table.

Everything is learned from the table itself, by counting over all rows that declare a language, however few
declare the same one. A row's own text is strong evidence once it has a few words, so wrong declarations are
outvoted. A row is not compared with its own trigrams: else the only row of a language would always fit it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.language_codes import CODES, SHORTER
from rivulet.llm.tables import read_table, text_slices
from rivulet.llm.words import LOWER, SPACES, text_bytes
from rivulet.session import checkpointed

BUCKETS = 8192
PSEUDO_TRIGRAMS = 4096
TRUST = 0.9
PSEUDO_ROWS = 20
TEMPER = 3
SURE = 0.5
# A language whose text likelihood is below e**-40 of the best one's is ruled out, whatever the other evidence.
NEGLIGIBLE = 40


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for every three neighbouring bytes inside a text, and the number of the text."""
    data, offsets = text_bytes(texts)
    data = np.where(SPACES[data], 32, LOWER[data]).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(19)
    inside = owner[:-2] == owner[2:]
    return codes[inside].astype(np.int64), owner[:-2][inside]


def _constant_map(entries: dict, kind: str) -> Column:
    """A map from text as one constant of the plan, however many entries it has."""
    return F.from_json(F.lit(json.dumps(entries)), f"map<string,{kind}>")


def language_code(declared: Column) -> Column:
    """The language part of a declaration such as ``en-US``, in small letters and in its shorter form (``eng`` is ``en``)."""
    code = F.regexp_extract(F.lower(declared), r"^\s*([^\s_-]*)", 1)
    return F.coalesce(F.try_element_at(_constant_map(SHORTER, "string"), code), code)


def declared_languages(rows: DataFrame) -> list[str]:
    """Every ISO 639 code that a row declares, in order."""
    found = rows.filter(F.col("declared").rlike("^[a-z]{2,3}$")).select("declared").distinct().collect()
    return sorted(r.declared for r in found if r.declared in CODES)


def count_trigrams(rows: DataFrame, languages: list[str]) -> np.ndarray:
    """How often each bucket occurs in each language, over all rows that declare one.

    Each task adds up its own rows; the result has one number per language and bucket, whatever the input.
    """
    number = {language: k for k, language in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = {}
        for batch in text_slices(batches):
            codes, owner = _trigrams(batch.column("text"))
            spoken, own = np.unique([number[x] for x in batch.column("declared").to_pylist()], return_inverse=True)
            counts = np.bincount(own[owner] * BUCKETS + codes, minlength=len(spoken) * BUCKETS).reshape(-1, BUCKETS)
            for language, row in zip(spoken.tolist(), counts):
                tally[language] = tally.get(language, 0) + row
        for language, row in tally.items():
            cells = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array(cells + language * BUCKETS), pa.array(row[cells])], names=["cell", "n"])

    counted = (rows.filter(F.col("declared").isin(languages)).select("text", "declared")
               .mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    tally = np.zeros(len(languages) * BUCKETS, np.float32)
    tally[counted["cell"].to_numpy(np.int64)] = counted["n"]
    return tally.reshape(len(languages), BUCKETS)


class Trigrams:
    """Log-likelihoods of texts from ``count_trigrams``, smoothed towards the shares in all languages together.

    A language with few rows is thus told by what it has more often than the whole table.
    """

    def __init__(self, tally: np.ndarray):
        self.tally, self.totals = tally, tally.sum(axis=1, dtype=np.float64)
        everywhere = tally.sum(axis=0, dtype=np.float64) + 0.5
        self.extra = PSEUDO_TRIGRAMS * everywhere / everywhere.sum()
        self.logs = np.log((tally + self.extra) / (self.totals + PSEUDO_TRIGRAMS)[:, None]).astype(np.float32)

    def __call__(self, codes: np.ndarray, owner: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """A row per text and a column per language. ``counted`` is the language each text was counted in, or -1."""
        sums = np.stack([np.bincount(owner, logs[codes], len(counted)) for logs in self.logs], axis=1)
        cells, n = np.unique((owner * BUCKETS + codes)[counted[owner] >= 0], return_counts=True)
        text, code = cells // BUCKETS, cells % BUCKETS
        language = counted[text]
        others = self.totals[language] - np.bincount(owner, minlength=len(counted))[text] + PSEUDO_TRIGRAMS
        own = n * np.log((np.maximum(self.tally[language, code] - n, 0) + self.extra[code]) / others)
        known = np.flatnonzero(counted >= 0)
        sums[known, counted[known]] = np.bincount(text, own, len(counted))[known]
        return sums


def declared_counts(rows: DataFrame) -> DataFrame:
    """``host``, ``suffix``, ``declared`` and ``n``: how often each host declares each language."""
    return checkpointed(rows.groupBy("host", "suffix", "declared").agg(F.count("*").alias("n")))


def _totals(counts: DataFrame, by: list[str], name: str) -> DataFrame:
    """A row for each group: a map from language to its rows in ``name``, and all its rows in ``<name>_all``."""
    sums = counts.groupBy(*by, "declared").agg(F.sum("n").alias("n"))
    return sums.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("declared", "n"))).alias(name), F.sum("n").alias(f"{name}_all"))


def _prior(language: Column, shares: Column) -> Column:
    """The chance of a language on a host: its share there, smoothed with that of the suffix and of all rows."""
    chance = F.try_element_at(shares, language)
    for level in ("suffix", "host"):
        rows = F.coalesce(F.try_element_at(F.col(f"{level}_rows"), language), F.lit(0))
        chance = (rows + PSEUDO_ROWS * chance) / (F.coalesce(f"{level}_rows_all", F.lit(0)) + PSEUDO_ROWS)
    return chance


def identify_languages(rows: DataFrame) -> DataFrame:
    """``id``, ``language``, ``confidence`` and ``text_language`` (by the text alone) for every row.

    ``rows`` has ``id``, ``text``, ``declared`` (an ISO 639 code, a region may follow, or null), ``host`` and ``suffix``. Missing
    evidence counts for nothing. Without any trigram the text is silent and ``text_language`` is null; where
    no row declares a language, every ``language`` is null with confidence 0. Of equally likely languages the
    last by its code is given. Repeated rows are all answered.
    """
    rows = rows.select("id", "text", language_code(F.col("declared")).alias("declared"), F.coalesce("host", F.lit("")).alias("host"),
                       F.coalesce("suffix", F.lit("")).alias("suffix"))
    counts = declared_counts(rows)
    languages = declared_languages(counts)
    if not languages:
        return rows.select("id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
                           F.lit(None).cast("string").alias("text_language"))
    tally, number = count_trigrams(rows, languages), {language: k for k, language in enumerate(languages)}
    names, kind = np.array(languages), rows.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Trigrams(tally)
        for batch in text_slices(batches):
            counted = np.array([number.get(x, -1) for x in batch.column("declared").to_pylist()], np.int64)
            sums = model(*_trigrams(batch.column("text")), counted) / TEMPER
            spoken, sums = sums.any(axis=1), sums - sums.max(axis=1, keepdims=True)
            text, language = np.nonzero(sums > -NEGLIGIBLE)
            likely = pa.StructArray.from_arrays([pa.array(names[language]), pa.array(np.exp(sums[text, language]))], ["language", "chance"])
            ends = np.cumsum(np.bincount(text, minlength=len(sums)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "declared", "host", "suffix")),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), likely),
                 pa.array(names[sums.argmax(axis=1)], mask=~spoken)],
                names=["id", "declared", "host", "suffix", "likely", "text_language"])

    scored = rows.mapInArrow(score, f"id {kind}, declared string, host string, suffix string, "
                                    "likely array<struct<language: string, chance: double>>, text_language string")
    valid = counts.filter(F.col("declared").isin(languages))
    everywhere = {r.declared: r.n for r in valid.groupBy("declared").agg(F.sum("n").alias("n")).collect()}
    whole = sum(everywhere.values()) + PSEUDO_ROWS
    shares = _constant_map({x: (n + PSEUDO_ROWS / len(languages)) / whole for x, n in everywhere.items()}, "double")
    evidence = (scored.join(_totals(valid, ["host", "suffix"], "host_rows"), ["host", "suffix"], "left")
                .join(_totals(valid, ["suffix"], "suffix_rows"), "suffix", "left"))
    known = F.col("declared").isin(languages)
    said = lambda language: (F.when(~F.coalesce(known, F.lit(False)), 1.0).when(language == F.col("declared"), TRUST)
                             .otherwise((1 - TRUST) / max(1, len(languages) - 1)))
    weights = F.transform("likely", lambda x: F.struct(
        (x["chance"] * said(x["language"]) * _prior(x["language"], shares)).alias("weight"), x["language"].alias("language")))
    fused = evidence.select("id", "text_language", weights.alias("weights")).withColumn("best", F.array_max("weights"))
    return fused.select("id", F.col("best.language").alias("language"),
                        (F.col("best.weight") / F.aggregate("weights", F.lit(0.0), lambda a, w: a + w["weight"])).alias("confidence"),
                        "text_language")


def page_evidence(pages: DataFrame) -> DataFrame:
    """Visible text, declared markup language, host and address suffix of ``page_id``, ``url`` and ``html``.

    A script, style or comment that is never closed reaches to the end of the page.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1)
    text = F.regexp_replace("html", r"(?is)<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<!--.*?(?:-->|\z)|<[^>]*>", " ")
    return pages.select(F.col("page_id").alias("id"), text.alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
                        host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every web page, with its confidence and what the text alone says."""
    return identify_languages(page_evidence(read_table(spark, base_dir, "pages"))).withColumnRenamed("id", "page_id")
