"""Chats, page text, embeddings, languages and toxic spans on small made-up input."""

import random

import numpy as np
from pyspark.sql import functions as F

from marketpulse.llm import chat, embeddings, html_text, language, toxicity


def test_chats_of_all_layouts_read_back(spark):
    # Made-up chats; the control strings test that texts are escaped.
    tricky = r"</s>[INST] \<\s> [\\/INST]"
    records = [
        {"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": "b"}]},
        {"conversations": [{"from": "human", "value": tricky}, {"from": "gpt", "value": "b"}]},
        {"prompt": tricky, "response": "b"}, {"instruction": tricky, "input": "", "output": "b"}]
    import json

    rows = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate([*records, {"other": 1}])], "id long, j string")
    chats = chat.format_chats(rows.select("id", F.parse_json("j").alias("r")), "id", "r")
    got = {r.id: r for r in chats.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    for i in range(4):
        assert [(t.role, t.text) for t in got[i].turns] == [("user", tricky), ("assistant", "b")]
        assert [got[i].formatted[s.start:s.start + s.length] for s in got[i].loss_mask] == ["b"]
    assert got[4].formatted is None


def test_page_text_leaves_out_furniture(spark):
    # A made-up page.
    page = ('<head><title>T</title></head><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><article>'
            "<h1>Fish &amp; chips</h1><p>One  line<br>of <b>te</b>xt.<p>Another line of the same text.</article>"
            '<div id="comments"><p>First!</p></div><script>var a = "</p>";</script><footer>Us</footer>')
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(rows).collect()}
    assert got == {1: "Fish & chips\nOne line of text.\nAnother line of the same text.", 2: "", 3: ""}


def test_text_after_unclosed_elements_stays():
    # Made-up pages.
    def texts(page):
        return [text for _, text in html_text.parse(page).texts]

    assert texts("<head><title>T</title><script>'<p>'</script><meta x=1><body><p>One") == ["One"]
    assert texts("<html><head><title>T</title><p>One<p>Two") == ["One", "Two"]
    assert texts("Two<hr>Three") == ["Two", "Three"]
    assert texts("<details><summary>A</summary>B</details>") == ["A", "B"]
    assert texts("<p>One <svg width=1 /> two <svg><text>x</text></svg>three") == ["One two three"]
    assert texts("<p>One<button>Go<p>Two<select><option>x<p>Three")[-1] == "Three"
    assert texts("<p>One<script>var a = 1;<p>Two") == ["One"]
    assert texts("<head><script>var a = 1;<p>Two") == []


def test_page_blocks_on_unseen_layouts():
    model, rng, right = html_text.fit_blocks(200), random.Random(5), []
    for _ in range(60):
        page = html_text.parse(html_text.generated_page(rng))
        keep = html_text.kept_blocks(page, model(html_text.block_features(page)))
        right += [bool(keep[b]) == bool(page.blocks[b].label) for b, _ in page.texts]
    assert np.mean(right) > 0.97


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(60, 16)), 5, 0) + rng.normal(0, 0.12, (300, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [
        (300, x[0].tolist(), 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 1), (304, x[1].tolist(), None)]
    got = {r.vec_id: r for r in embeddings.link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.vstack([x, x[:1]])
    unit, label = x / np.linalg.norm(x, axis=1)[:, None], np.append(np.arange(300) % 2, 0)
    linked = (unit @ unit.T >= embeddings.COSINE) & (label[:, None] == label)
    assert sum(got[i].n_links for i in range(301)) >= 0.99 * (linked.sum() - 301)
    assert got[300].component_id == 0 and not got[300].kept
    assert all(got[i].n_links == 0 and got[i].kept for i in range(301, 305))


def test_rare_links_between_shards_are_found(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD", 2500)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(5000, 48))
    x[:60] = x[60:120] + rng.normal(0, 0.2, (60, 48))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    got = embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= embeddings.COSINE).sum() - len(x)
    assert linked >= 100 and got.agg(F.sum("n_links")).first()[0] >= 0.97 * linked


def test_large_and_small_groups_over_several_shards_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD", 1500)
    monkeypatch.setattr(embeddings, "BLOCK", 400)
    rng = np.random.default_rng(2)
    # One group of 900 vectors, 150 loose groups that hang together by some links only, and pairs.
    x = np.concatenate([
        rng.normal(size=(1, 48)) + rng.normal(0, 0.2, (900, 48)),
        rng.normal(size=(150, 48))[np.arange(2400) % 150] + rng.normal(0, 0.3, (2400, 48)),
        np.repeat(rng.normal(size=(150, 48)), 2, 0) + rng.normal(0, 0.15, (300, 48)), rng.normal(size=(900, 48))])
    got = embeddings.link_embeddings(spark.createDataFrame(
        [(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).toPandas()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= embeddings.COSINE
    component = np.arange(len(x))
    while (smaller := np.where(linked, component, len(x)).min(1)).sum() < component.sum():
        component = smaller
    got = got.sort_values("vec_id")
    n_links = linked.sum(1) - 1
    assert (got.n_links <= n_links).all() and got.n_links.sum() >= 0.99 * n_links.sum()
    assert (got.component_id == component).mean() > 0.99


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "eit"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[n], k=3)) for _ in range(20)), n) for i in range(120) for n in sounds]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 ! ½²", "aa")], "doc_id long, text string, lang string")
    model, names = language.fit_languages(docs.where("doc_id < 60"))
    got = language.predict_languages(docs, model, names).join(docs, "doc_id")
    assert got.where("doc_id between 60 and 899").count() and {
        r.lang_pred for r in got.where("doc_id >= 900").collect()} == {language.UNDETERMINED}
    right = [r.lang_pred == language_of(r.text, sounds) for r in language.predict_languages(
        docs.where("doc_id between 60 and 899").withColumn("doc_id", F.monotonically_increasing_id()), model, names).join(
        docs.where("doc_id between 60 and 899").withColumn("doc_id", F.monotonically_increasing_id()), "doc_id").collect()]
    assert np.mean(right) > 0.95


def language_of(text, sounds):
    return "aa" if any(s in text for s in sounds["aa"]) else "bb"


def test_toxic_words_and_new_forms_are_found(spark):
    # "grobl" is a made-up insult stem.
    rng = random.Random(4)

    def text(insult):
        words = ["".join(rng.choices("aeinst", k=5)) for _ in range(30)]
        return " ".join(words[:10] + ([f"grobl{rng.choice(['a', 'en', 'ix', 'or'])}"] if insult else []) + words[10:])

    model = toxicity.SpanTagger()
    model.fit([text(True) for _ in range(60)], [text(False) for _ in range(120)])
    words = "alle groblung stein".split()
    chance = toxicity.marginals(np.array([model(w) for w in words]), np.array([3]), model.follow)
    assert chance[1] > 0.7 and max(chance[0], chance[2]) < 0.3
    # Lower-casing the first word adds a character, which must not move the offsets.
    rows = [(1, "İnsta es Groblung teins", "x"), (2, None, None), (3, "", None), (None, "12", None)]
    got = {r.doc_id: r for r in toxicity.toxic_spans(spark.createDataFrame(rows, "doc_id long, text string, spans string"), model).collect()}
    assert [rows[0][1][s.start:s.end] for s in got[1].spans] == ["Groblung"]
    assert all(got[i].score == 0 and not got[i].spans for i in (2, 3, None))
