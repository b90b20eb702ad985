import os
import tracemalloc

import numpy as np
import pyarrow as pa

from rivulet.llm import language
from rivulet.llm.tables import text_slices

TEXTS = {"en": "the cat and the dog went to the house of the king with a hat",
         "de": "der hund und die katze gingen in das haus des königs mit einem hut",
         "fr": "le chien et le chat sont allés dans la maison du roi avec un chapeau"}


def rows():
    return [(f"{code}{k}", TEXTS[code], code.upper(), f"h{code}", "org") for code in TEXTS for k in range(30)]


def identify(spark, more):
    frame = spark.createDataFrame(rows() + more, "id string, text string, declared string, host string, suffix string")
    return {r.id: r for r in language.identify_languages(frame).collect()}


def test_text_outvotes_a_wrong_declaration_and_hosts_decide_without_text(spark):
    got = identify(spark, [("wrong", TEXTS["de"], "en", "hen", "org"), ("silent", None, None, "hfr", "org"),
                           ("bare", "", None, None, None), ("odd", TEXTS["fr"], "klingon", "new", "net"),
                           ("bare", "", None, None, None)])
    assert all(got[r[0]].language == r[2].lower() and got[r[0]].confidence > 0.9 for r in rows())
    assert got["wrong"].language == "de" and got["odd"].language == "fr"
    assert got["silent"].language == "fr" and got["silent"].text_language is None
    assert got["bare"].text_language is None and got["bare"].confidence < 0.5


def test_rare_languages_are_told_whatever_their_share(spark):
    finnish = ["kissa ja koira menivät kuninkaan taloon hatun kanssa", "koira ja kissa olivat kuninkaan talossa ilman hattua"]
    many = [(f"{code}-{k}", TEXTS[code], code, f"h{code}", "org") for code in TEXTS for k in range(1000)]
    got = identify(spark, many + [("fi0", finnish[0], "fi", "a", "org"), ("fi1", finnish[1], "fin-FI", "b", "org"),
                                  ("wrong", TEXTS["en"], "mt", "c", "org")])
    assert [got[i].language for i in ("fi0", "fi1", "wrong")] == ["fi", "fi", "en"]


def test_many_languages(spark):
    codes = sorted(c for c in language.CODES if len(c) == 2)
    rare = [(c, " ".join(f"{c}{x}{c}" for x in "abcdefgh"), c, "many", "org") for c in codes if c not in TEXTS]
    got = identify(spark, rare)
    assert [got[r[0]].language for r in rare] == [r[0] for r in rare]


def test_plan_stays_small_with_hundreds_of_declared_languages(spark):
    codes = sorted(language.CODES)[::20]
    many = spark.createDataFrame([(c, f"{c} word", c, "host", "org") for c in codes], "id string, text string, declared string, host string, suffix string")
    found = language.identify_languages(many)
    assert len(codes) > 300 and found.count() == len(codes)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") < 20


def test_priors_are_smoothed_from_host_to_suffix_to_all_rows(spark):
    declared = [("a", "en", 30), ("a", "de", 10), ("b", "de", 20), ("c", "fr", 40)]
    suffix = {"a": "org", "b": "org", "c": "net"}
    more = [(f"{h}{c}{k}", None, c, h, suffix[h]) for h, c, n in declared for k in range(n)]
    silent = [("ask-a", None, None, "a", "org"), ("ask-new", None, None, "new", "org"), ("ask-far", None, None, "far", "info")]
    frame = spark.createDataFrame(more + silent, "id string, text string, declared string, host string, suffix string")
    got = {r.id: r for r in language.identify_languages(frame).collect()}
    share = lambda rows, above: {c: (rows.get(c, 0) + 20 * above[c]) / (sum(rows.values()) + 20) for c in above}
    everywhere = share({"en": 30, "de": 30, "fr": 40}, dict.fromkeys(("en", "de", "fr"), 1 / 3))
    org = share({"en": 30, "de": 30}, everywhere)
    for name, prior in (("ask-a", share({"en": 30, "de": 10}, org)), ("ask-new", org), ("ask-far", everywhere)):
        assert prior[got[name].language] == max(prior.values()) and abs(got[name].confidence - max(prior.values())) < 1e-9


def test_pages_with_unclosed_scripts_and_very_long_texts(spark):
    pages = [(1, "http://a.org/", '<html lang="en">the cat' + "<script" * 50_000), (2, None, "<p>" + "the dog and the cat " * 100_000), (3, "x", None)]
    found = language.page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.id: (r.text or "").strip()[:7] for r in found.collect()} == {1: "the cat", 2: "the dog", 3: ""}
    assert language.identify_languages(found).count() == 3


def test_tables_without_declarations_or_rows(spark):
    frame = spark.createDataFrame([("a", "text", None, None, None)], "id string, text string, declared string, host string, suffix string")
    assert [tuple(r) for r in language.identify_languages(frame).collect()] == [("a", None, 0.0, None)]
    assert language.identify_languages(frame.limit(0)).collect() == []


def test_pages_declare_what_they_are_written_in(spark, data_root):
    base = os.path.join(data_root, "odd")
    pages = language.page_evidence(spark.read.parquet(f"{base}/pages.parquet"))
    declared = {r.id: r.declared for r in pages.collect()}
    got = {r.page_id: r for r in language.page_languages(spark, base).collect()}
    assert set(got) == set(declared)
    agree = [got[i].language == d for i, d in declared.items() if d]
    assert sum(agree) > 0.9 * len(agree)


def test_likelihoods_alone_find_the_language_of_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language.identify_languages(docs.selectExpr("doc_id id", "text", "lang declared", "source host", "'' suffix"))
    right = found.join(docs.selectExpr("doc_id id", "lang"), "id").selectExpr("avg(int(text_language = lang))").first()[0]
    assert right > 0.95


def test_scoring_a_large_batch_takes_little_memory():
    batch = pa.record_batch({"text": [TEXTS["en"] * 50] * 1500})
    model = language.Trigrams(np.ones((4, language.BUCKETS), np.float32))
    tracemalloc.start()
    try:
        rows = sum(len(model(*language._trigrams(part["text"]), np.full(part.num_rows, -1))) for part in text_slices(iter([batch])))
        assert rows == 1500 and tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()
