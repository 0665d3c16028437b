"""Corpus operators against direct Python versions, round trips and held-out rows, on made-up texts."""

import hashlib
import io
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language_id, mixing, pseudonyms, quality_rules, toxicity, url_filter, warc


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_spans_and_cuts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "RUN_WORDS", 8)
    item = " ".join(f"q{i}" for i in range(14))
    items = spark.createDataFrame([("a", item), ("b", "Short ONE"), ("c", None), ("d", "...")], "item_id string, text string")
    rows = [(1, f"x y, {item.upper()} z"), (2, " ".join(f"q{i}" for i in range(9))), (3, None), (4, ""), (5, "a short-one! É"),
            (6, item), (7, "pad " * 30 + item + " " + item)]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id int, text string, items string")
    hits = decontamination.benchmark_hits(docs, items)
    assert {r["doc_id"]: (r["items"], [tuple(s) for s in r["spans"]]) for r in hits.collect()} == {
        1: (["a"], [(3, 16)]), 5: (["b"], [(2, 3)]), 6: (["a"], [(1, 14)]), 7: (["a"], [(31, 58)])}
    left = {r["doc_id"]: r["text"] for r in decontamination.remove_benchmark_passages(docs, items).collect()}
    assert left == {1: "x y, z", 2: rows[1][1], 3: None, 4: "", 5: "a É", 7: "pad " * 30}
    assert decontamination.benchmark_hits(docs, items.where("false")).count() == 0


def test_text_measures_match_python(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a b c a b c", "one two", "x x x x", "l\nl\n \nl", "# * $ é\u00a0é"]
    texts += ["".join(rng.choice(["a", "b", "Cc", " ", "\n", "\v ", "|"]) for _ in range(rng.randrange(300))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in quality_rules.judge_quality(docs).collect():
        text, m = row["text"] or "", row["measures"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"], m["n_dup_lines"], m["n_symbols"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutation_is_a_bijection(size):
    moved = [pseudonyms.permute(i, size, b"key", "t") for i in range(size)]
    assert sorted(moved) == list(range(size))
    assert [pseudonyms.permute(i, size, b"key", "t", back=True) for i in moved] == list(range(size))


def test_pseudonyms_keep_formats_and_links(spark):
    # All values are made up for this test.
    values = {"4111 1111 1111 1111": "card", "10.0.255.7": "ip", "2024-02-29": "iso_date", "31.12.1999": "dotted_date",
              "+1 (017) 555-0113": "phone", "900-12-3456": "tax_id", "zoë.b7@mail.example.com": "email"}
    for value, kind in values.items():
        new = pseudonyms.pseudonym(value, kind, b"key")
        assert new != value and pseudonyms.pseudonym(new, kind, b"key", back=True) == value
        assert [k for *_, k in pseudonyms.personal_values(f"x {new} y")] == [kind]
    rows = [(1, " and ".join(values)), (2, "4111 1111 1111 1111."), (3, "4111111111111112 and 2024-02-30, v 1.2.3"), (4, None)]
    got = {r["doc_id"]: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id int, text string"), b"key").collect()}
    assert got[1]["replaced"] == list(values.values()) and not any(v in got[1]["text"] for v in values)
    assert got[2]["text"].rstrip(".") in got[1]["text"]
    assert got[3]["text"] == rows[2][1] and got[3]["replaced"] == [] and got[4]["text"] is None


def test_archives_round_trip_and_detect_damage(spark, scratch):
    page = "<p>é " + "x" * 200
    rows = [(3, "http://a/", page), (1, None, page), (2, "http://b/\r\nX: y", "short"), (4, "u", "short"), (5, "u", None)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    got = {r["record_id"].rsplit(":", 1)[1]: r for r in warc.read_archives(spark, archives).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"], r["intact"]) for k, r in got.items()} == {
        "1": ("response", None, len(page.encode()), True), "3": ("revisit", "urn:x-page:1", len(page.encode()), True),
        "2": ("response", None, 5, True), "4": ("response", None, 5, True), "5": ("response", None, 0, True)}
    assert bytes(got["1"]["payload"]).decode() == page
    digest = hashlib.sha256(b"other").hexdigest()
    good, bad = (warc.record_bytes(i, "u", b"data", d, None, "2024-01-01T00:00:00Z")
                 for i, d in ((1, hashlib.sha256(b"data").hexdigest()), (2, digest)))
    assert [r.intact for r in warc.read_records(io.BytesIO(good + bad))] == [True, False]
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(good[:-9])))


def test_mixture_meets_repetition_and_entropy_limits(spark):
    tokens = {"a": 8000, "b": 1000, "c": 100, "d": 0}
    times = mixing.passes(tokens, mixing.mixture_weights(tokens, most_passes=3.0), None)
    assert times["a"] == pytest.approx(1) and max(times.values()) == pytest.approx(3)
    assert mixing.entropy(mixing.mixture_weights(tokens, bits=1.2)) == pytest.approx(1.2, abs=1e-6)
    rows = [(i, "w " * 10, "big" if i < 800 else None if i < 900 else "s", i) for i in range(1000)] + [(None, None, "none", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, mix_pass int")
    mixed = mixing.mix_sources(docs, most_passes=2.5, block_tokens=1000).collect()
    count = lambda s: sum(r["source"] == s for r in mixed)
    assert (count("big"), count(None), count("s"), count("none")) == (800, 250, 250, 1)
    assert {r["doc_id"] for r in mixed} == {r[0] for r in rows}
    first = [r["source"] for r in sorted(mixed, key=lambda r: r["mix_place"])[:650]]
    assert 330 < first.count("big") < 470
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    stock = {"xx": "lorem ipsum dolor sit amet elit".split(), "yy": "kwaz brujh ztok vrank mjolk".split()}
    rows = [(i, " ".join(rng.choices(stock[k], k=12)), k) for i, k in enumerate(["xx", "yy"] * 40)]
    docs = spark.createDataFrame(rows + [(90, None, "xx"), (91, "12 !", None)], "doc_id int, text string, lang string")
    model = language_id.fit_prototypes(docs.where("doc_id < 40"))
    got = {r["doc_id"]: r for r in language_id.predict_language(docs, model).collect()}
    assert all(got[i]["lang_pred"] == k and 0 <= got[i]["lang_score"] <= 1 for i, _, k in rows)
    assert got[90]["lang_pred"] == got[91]["lang_pred"] == "und"
    assert np.allclose(np.linalg.norm(language_id.document_vectors(["ab", "日本語"])[0], axis=1), 1)
    assert language_id.predict_language(docs, {}).select("lang_pred").distinct().collect()[0][0] == "und"


def test_filters_on_languages_do_not_repeat_the_prediction(spark, capsys):
    docs = spark.createDataFrame([(1, "lorem ipsum", "xx")], "doc_id int, text string, lang string")
    judged = language_id.predict_language(docs, language_id.fit_prototypes(docs))
    judged.where("lang_pred <> 'und' and lang_score > 0.1").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    # "glorp" and "snarfen" stand in for insults.
    text = lambda bad: " ".join(rng.choices([f"word{chr(97 + i)}" for i in range(26)], k=30) + ["glorp", "snarfen"] * bad)
    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id int, text string, label int")
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, docs.where("doc_id < 200")).collect()}
    assert all(0 <= s <= 1 for s in scored.values()) and len(scored) == 302
    assert sum((scored[i] >= 0.5) == label for i, _, label in rows[200:]) >= 98
    assert scored[900] < 0.5 and scored[901] < 0.5
    assert toxicity.score_toxicity(docs, docs.where("false")).agg(F.max("toxicity")).first()[0] == 0


def test_url_rules_and_learned_verdicts(spark):
    rules = (url_filter.Rule("allow", "org"), url_filter.Rule("block", "a.org", "/x/"), url_filter.Rule("block", "com", "/ads"))
    urls = ["http://A.org/x/1", "https://b.a.ORG/x", "ftp://bada.org/x/", "http://c.com/ads?q=1", "http://org", None, "no-scheme", "x://h?q#f"]
    want = [("a.org", "/x/1", "a.org/x/", "block"), ("b.a.org", "/x", "org/", "allow"), ("bada.org", "/x/", "org/", "allow"),
            ("c.com", "/ads", "com/ads", "block"), ("org", "", None, None), ("", "", None, None), ("", "", None, None), ("h", "", None, None)]
    docs = spark.createDataFrame(list(enumerate(urls)), "host int, url string").withColumnRenamed("host", "page_id")
    got = {r["page_id"]: r for r in url_filter.judge_urls(docs, rules).collect()}
    for i, (host, path, rule, verdict) in enumerate(want):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict if verdict else got[i]["verdict"] in ("allow", "block")


def test_labels_go_to_the_texts_and_no_text_is_shuffled(spark, tmp_path, monkeypatch):
    from ledgerline.llm import jobs, toxicity
    spark.range(50).selectExpr("id AS doc_id", "concat('text ', id) AS text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(50).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    plans = []

    def score(docs, labelled):
        plans.append(labelled._jdf.queryExecution().executedPlan().toString())
        return docs.selectExpr("*", "0.0D AS toxicity")

    monkeypatch.setattr(toxicity, "score_toxicity", score)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.toxicity_scores(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]
