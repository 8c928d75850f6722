"""Corpus operators against brute force, round trips and odd rows.

All texts, addresses, numbers and pages are made up for the tests.
"""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (html_text, language_model, mixing, personal_data, pieces, quality, recurrent_net, search,
                            simhash, toxicity, warc)
from ledgerlens.operators.components import connected_components

DOCS = "doc_id long, text string, source string, row string, law int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULLs in every column, empty and long texts, repeated rows, and columns named like internal ones."""
    rows = [(1, "One two three four. " * 3000, "a", "x", 1), (2, None, "a", "x", 1), (3, "", None, None, None),
            (None, "no key here at all", "b", "x", 1), (4, "same words again and again", "b", "x", 1),
            (4, "same words again and again", "b", "x", 1), (5, " \n\t ", "c", "x", 1), (6, "字" * 500, None, "x", 1)]
    return spark.createDataFrame(rows, DOCS)


def test_mixing_reaches_the_target_shares(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"),
                                    F.when(F.col("id") < 4000, "big").otherwise("small").alias("source"))
    mixed = mixing.mix_sources(docs, weights={"big": 1.0, "small": 3.0})
    count = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(count["small"] / sum(count.values()) - 0.75) < 0.03
    assert abs(sum(count.values()) / 6000 - 1) < 0.05


def test_documents_without_a_key_are_drawn_and_placed_apart(spark):
    docs = spark.range(2000).selectExpr("CAST(NULL AS long) AS doc_id", "concat('text ', 1000 + id) AS text", "'a' AS source")
    mixed = mixing.mix_sources(docs)
    assert 1150 < mixed.distinct().count() < 1380  # a share of 1 - 1/e is drawn at least once
    texts = [r["text"] for r in mixed.collect()]
    assert texts != sorted(texts)


@pytest.mark.parametrize("mean", [0.2, 3.5, 2000.0])
def test_poisson_counts_have_the_right_mean_and_spread(spark, mean):
    law = spark.range(1).select(mixing.poisson_steps(F.lit(mean)).alias("law"))
    drawn = spark.range(4000).join(F.broadcast(law)).select(
        mixing.poisson_count(mixing.uniform(1, F.col("id")), F.col("law")).alias("n"))
    found = drawn.agg(F.avg("n"), F.var_samp("n")).first()
    assert abs(found[0] - mean) < 5 * (mean / 4000) ** 0.5
    assert abs(found[1] / mean - 1) < 0.15


def test_odd_documents_pass_through_every_text_operator(spark, odd_docs):
    n = odd_docs.count()
    assert mixing.mix_sources(odd_docs).columns == odd_docs.columns
    assert quality.apply_rules(odd_docs).count() == n
    assert simhash.near_duplicates(odd_docs).count() == n
    assert odd_docs.select(personal_data.personal_spans(F.col("text"))).count() == n
    encoded = pieces.encode_documents(odd_docs, pieces.default_model())
    assert {r["text"] or "" for r in encoded.collect()} == {r["decoded"] for r in encoded.collect()}
    empty = odd_docs.limit(0)
    for result in (mixing.mix_sources(empty), quality.apply_rules(empty), simhash.near_duplicates(empty),
                   pieces.encode_documents(empty, pieces.default_model())):
        assert result.count() == 0


def test_quality_measures(spark):
    text = "a b c\na b c\nthe end $$"
    row = quality.measure(spark.createDataFrame([(text,)], "text string")).first()
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (9, 14, 2, 1, 6)


def test_quality_measures_equal_brute_force(spark, odd_docs):
    pick = random.Random(6)
    words = ["tea", "The", "é#", "$", "a\u00a0b", "of", "<b>"]
    texts = ["".join(w + pick.choice((" ", " ", "\n", "\t ", "\n\n")) for w in pick.choices(words, k=pick.randint(0, 90)))
             for _ in range(200)]
    # Columns named like the operator's own helpers, and like one of its results, are no obstacle.
    docs = spark.createDataFrame(list(enumerate(texts)), "_words long, text string").withColumns(
        {"_windows": F.lit(1), "n_words": F.lit(-1)}).unionByName(odd_docs.select("text"), allowMissingColumns=True)
    found = quality.apply_rules(docs)
    assert {"_words", "_windows"} < set(found.columns)
    for row in found.collect():
        text = row["text"] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(own, own[1:], own[2:], strict=False))
        often = Counter(windows)
        repeated = len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)})
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        failed = len(own) < 50 or 100 * repeated > 50 * len(own)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and row["kept"])


@pytest.mark.parametrize("size", [300, 5000])
def test_near_links_connect_as_all_pairs_do(spark, size):
    pick = random.Random(size)
    prints = {pick.getrandbits(64) for _ in range(size // 2)}
    centre = pick.getrandbits(64)
    while len(prints) < size:  # a large group of near copies and some chains
        base = pick.choice((centre, pick.choice(tuple(prints)[:50])))
        prints.add(base ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)))
    values = np.array(sorted(prints), dtype=np.uint64)
    df = spark.createDataFrame(pd.DataFrame({"fp": values.view(np.int64)}))
    roots = {r["node"]: r["root"] for r in connected_components(simhash.near_links(df, 3)).collect()}
    left, want = set(range(size)), []
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            group |= edge
            near = np.bitwise_count(values[list(edge)][:, None] ^ values) <= 3
            edge = set(np.flatnonzero(near.any(axis=0)).tolist()) & left
            left -= edge
        want.append(frozenset(values[list(group)].view(np.int64).tolist()))
    got: dict[int, set] = {}
    for v in values.view(np.int64).tolist():
        got.setdefault(roots.get(v, v), set()).add(v)
    assert {frozenset(g) for g in got.values()} == set(want)


def test_one_row_of_each_group_stays(spark):
    long = "one two three four five six seven eight nine ten"
    other = "quite another text that shares nothing with the first at all"
    rows = [(1, long), (2, long), (2, other), (None, long), (3, "alone here with some words"), (3, "alone here with some words"),
            (None, "without any key but with its own words"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, simhash.keep_first(docs).collect()), key=str)
    assert kept == sorted([rows[0], rows[2], rows[4], rows[6], rows[7]], key=str)
    assert simhash.keep_first(docs.limit(0)).count() == 0


def test_sampled_training_is_bounded_when_one_text_fills_a_third(spark):
    rows = [("a vile hot text", 1)] * 500 + [(f"calm words {i}", 0) for i in range(1000)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"), max_rows=300)
    assert model.score("calm words") < 0.5


def test_copies_leave_the_training_sample_its_size(spark, monkeypatch):
    rows = [(f"calm words {i}", i % 2) for i in range(600)] + [("one common text", 0)] * 5400
    sizes = []
    monkeypatch.setattr(toxicity, "telling_features", lambda sample, most: sizes.append(sample.count()) or [])
    toxicity.train(spark.createDataFrame(rows, "text string, toxic int"), max_rows=300)
    assert 240 < sizes[0] < 360


def test_pieces_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    with open(pieces.default_model(), "rb") as f:
        model = f.read()
    library, codec, pick = SentencePieceProcessor(model_proto=model), pieces.Codec(pieces.PieceModel(model)), random.Random(1)
    texts = ["", " ", "a  b ", "\n\tx", "a\0b", "<s> </s>", "▁a ▁▁b", "a" * 3000, " " * 500, "the" * 900]
    texts += ["".join(pick.choices(["the", "in", " ", "  ", "a", "aa", "\n", "é", "字", "tion", "🎉"], k=40)) for _ in range(500)]
    for text, (ids, decoded) in zip(texts, codec.encode(texts), strict=True):
        want = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == library.decode(want)
    only_ids = list(pieces.Codec(codec.model, decode=False).encode(texts))
    assert only_ids == [(ids, None) for ids, _ in codec.encode(texts)]


def test_swaps_stop_identity_terms_from_raising_scores(spark):
    pick, rows = random.Random(2), []
    for i in range(600):
        toxic = i % 2
        words = pick.choices("river stone cloud table window garden".split(), k=6) + (["vile"] if toxic else [])
        # Toxic lines name a group far more often than neutral ones do.
        words += ["muslim"] if pick.random() < (0.8 if toxic else 0.1) else []
        rows.append((" ".join(words), toxic))
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    neutral = "a muslim garden by the river"
    fair, plain = toxicity.train(labelled), toxicity.train(labelled, fairness=0.0)
    assert fair.score(neutral) < plain.score(neutral)
    assert fair.score(neutral) < 0.5 < fair.score("vile river stone")


def test_archives_round_trip_with_seeks(spark, tmp_path):
    rows = [(3, "http://a/x y", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "http://b", None), (5, "u", ""), (4, "u", "é\r\n\r\n" * 99999)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    found = {r["page_id"]: r for r in warc.read_archives(index).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 4: ("response", None)}
    assert found[3]["payload_bytes"] == 11
    place = index.where("page_id = 4").first()
    payload = warc.BundleReader(place["bundle"]).record(place["frame"], place["offset"])[1]
    assert hashlib.sha1(payload).digest() == hashlib.sha1(rows[4][2].encode()).digest()


def test_main_text_leaves_the_rest_of_the_page(spark):
    page = ("<html><head><title>t</title></head><body><header>Site</header><div class='menu'>Home</div><div class='post-{}'>"
            "<h1>Tea &amp; toast</h1><p>First  line<br>goes on and on for a while.</p><p>Second one is long enough too.</p>"
            "<div class='comments'><p>Nice!</p></div></div><aside>More</aside><form><p>Join</p></form><footer>c</footer></body></html>")
    df = spark.createDataFrame([(i, "http://h.example/1", page.format(i)) for i in range(3)] + [(9, None, None)],
                               "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html_text.main_text(df).collect()}
    assert texts[1] == "Tea & toast\n\nFirst line goes on and on for a while.\n\nSecond one is long enough too."
    assert texts[9] == ""


def test_pages_that_share_an_id_keep_their_own_payloads(spark, tmp_path):
    rows = [(1, "u", "same"), (5, "u", "same"), (5, "u", "other")]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    found = sorted((r["page_id"], r["payload_bytes"], r["record_type"]) for r in warc.read_archives(index).collect())
    assert found == [(1, 4, "response"), (5, 4, "revisit"), (5, 5, "response")]


@pytest.mark.parametrize("page", [
    "<div class='container with-sidebar'>{}</div>",
    "<div class='layout no-sidebar'><article>{}</article></div>",
    "<div class='sidebar layout'><article>{}</article></div><div class='related'><article>Other tale</article></div>",
    "<div id='search'><main>{}</main></div>",
    "<div class='widget'>{}</div><div class='ads'>Buy</div>",
    "<article>{}</article><div id='comments'><article class='comment'>" + "Nice tale, thank you! " * 9 + "</article></div>"])
def test_marked_layouts_keep_the_article(page):
    text = html_text.text_under(pd.Series([page.format("<p>A long tale of tea and toast.</p>")]), pd.Series([None]))
    assert text[0] == "A long tale of tea and toast."


@pytest.mark.parametrize("page", [
    "<div class='post'><h1>Tea</h1><div class='entry'><p>Intro.</p><p>{}</p></div></div>",
    "<div class='post'><h1>Tea</h1><div class='lead'>Intro.</div><div class='entry'><p>{}</p></div></div>",
    "<div class='post'><h1>Tea</h1><div class='body'><div class='lead'>Intro.</div><div class='entry'><p>{}</p></div></div></div>",
    "<div class='post'><div class='top'><h1>Tea</h1><p>Intro.</p></div><div class='entry'><p>{}</p></div></div>"])
def test_headings_and_sibling_sections_stay_without_an_article(page):
    body = "A long tale of tea and toast. " * 9 + "End."
    html = f"<body><div class='menu'>Home</div>{page.format(body)}<p><a href='/'>Next page</a></p></body>"
    host = max(scores := html_text.Page(html).scores(), key=scores.__getitem__)
    assert html_text.text_under(pd.Series([html]), pd.Series([host]))[0] == f"Tea\n\nIntro.\n\n{body}"


def test_strict_spans_equal_the_plain_patterns():
    pick = random.Random(4)
    parts = ["1.2.3.4", "a@b.co", "@", "_", " ", "+1 (555) 555-0100", "4111 1111 1111 1111", "-", ".", "300.1.1.1", "7", "é"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 9)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if all(int(p) < 256 for p in m[0].split("."))]
        got = [tuple(s[:3]) for s in personal_data.strict_spans(text) if s.kind in ("email", "ip")]
        assert got == want
    trees, limits = personal_data.trained()
    text = "call +1 (555) 555-0100 10.0.0.1 now"
    assert personal_data.redact(text, personal_data.find_spans(text, trees, limits)) == "call [PHONE] [IP] now"


def test_network_gradients_and_carried_state():
    pick = np.random.default_rng(0)
    flat = recurrent_net.first_weights(np.ones(recurrent_net.SYMBOLS)).astype(float)
    flat += pick.normal(0, 0.1, len(flat))
    texts = [pick.integers(1, 60, n) for n in (5, 9, 1, 0)]
    _, read, goal = next(recurrent_net.windows(texts, 8, 32))[0]
    slope = np.zeros_like(flat)
    recurrent_net.backward(recurrent_net.named(flat), recurrent_net.named(slope), np.zeros((4, recurrent_net.HIDDEN)), read, goal)
    for i in (recurrent_net.CUTS[0] + 40, recurrent_net.CUTS[1] + 77, recurrent_net.CUTS[2] + 1, recurrent_net.CUTS[4] + 9):
        step = np.zeros_like(flat)
        step[i] = 0.01
        ups = [recurrent_net.log_likelihood(flat + s * step, texts).sum() for s in (1, -1)]
        assert abs(slope[i] + (ups[0] - ups[1]) / 0.02) < 1e-3
    long = pick.integers(1, 60, 100)
    assert np.isclose(recurrent_net.log_likelihood(flat, [long])[0], recurrent_net.log_likelihood(flat, [long, long[:40]])[0])


def test_recurrent_net_takes_outputs_of_any_size():
    """Outputs whose exponentials would be too large for 32 bits still give probabilities."""
    flat = recurrent_net.first_weights(np.ones(recurrent_net.SYMBOLS))
    text = [np.arange(1, 60, dtype=np.int16)]
    own, before = recurrent_net.named(flat), recurrent_net.log_likelihood(flat, text)[0]
    # The same number on all outputs of a softmax changes no probability.
    own["class_bias"] += 200
    own["symbol_bias"] += 200
    assert np.isclose(recurrent_net.log_likelihood(flat, text)[0], before, rtol=1e-4)



def test_more_new_words_than_carried_ones_are_encoded():
    from_training = np.array([language_model.xxhash.xxh64_intdigest(b"known")], np.uint64).view(np.int64)
    vocabulary = language_model.Vocabulary(from_training, np.array([3]))
    places = vocabulary.places([[b"known", *(b"new%d" % i for i in range(9))]])[0]
    assert vocabulary.encode(places).tolist() == [2] + [language_model.REST] * 9


def test_language_model_beats_counts_on_texts_set_aside(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 5 == 1
    sums = language_model.log_likelihood(docs, ~held_out).where(held_out).agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_word_counts_and_base_scores_equal_brute_force(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(language_model, "CARRIED_WORDS", 6)  # most counts are joined
    rows = odd_docs.collect()
    learned = [r["text"] or "" for r in rows if r["doc_id"] is not None and r["doc_id"] % 2 == 0]
    counts = Counter(w for t in learned for w in [*t.lower().split(), "END"])
    total = sum(counts.values())
    want = []
    for r in rows:
        words = [*(r["text"] or "").lower().split(), "END"]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        want.append((r["doc_id"] or 0, len(words), sum(counts[w] > 0 for w in words), total, round(base, 6)))
    found = language_model.log_likelihood(odd_docs, F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))).collect()
    assert sorted((r[0] or 0, r[1], r[2], r[3], round(r[4], 6)) for r in found) == sorted(want)
    assert all(r["score"] < 0 for r in found)
    assert language_model.log_likelihood(odd_docs.limit(0), F.lit(True)).count() == 0


def test_the_network_learns_from_every_text(spark, monkeypatch):
    # Weights are averages over texts, so a trainer that ends at its mean length must give that of all texts.
    class MeanLength:
        def __init__(self, weights):
            self.lengths = []

        def learn(self, texts):
            self.lengths += [len(t) for t in texts]
            self.flat = np.float32([np.mean(self.lengths)])

    monkeypatch.setattr(language_model, "net", SimpleNamespace(Trainer=MeanLength))
    monkeypatch.setattr(language_model, "TEXTS_PER_WORKER", 500)
    texts = spark.range(4000).selectExpr("hash(id) AS place", "unhex(repeat('0100', int(id % 40))) AS symbols")
    assert np.isclose(language_model.fit(texts, 4000, np.zeros(1, np.float32))[0], 19.5, rtol=1e-5)


def test_top_k_equals_brute_force(spark):
    pick = np.random.default_rng(1)
    cells = pick.integers(-3, 4, (300, 5))  # small values make many ties
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(cells)], "vec_id long, embedding array<long>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in
           search.exact_top_k(df.where("vec_id % 50 = 0"), df, 5, block_rows=64).collect()}
    for q in range(0, 300, 50):
        scores = cells @ cells[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [got[q, r + 1] for r in range(5)] == [(i, scores[i]) for i in best]


def test_labelled_documents_with_odd_rows(spark, scratch):
    spark.createDataFrame([(i, i % 2) for i in range(40)] + [(3, None), (None, 1)], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(i, None if i == 7 else f"words {i}", 5) for i in range(60)] + [(None, "no key", 5)],
                                 "doc_id long, text string, toxic int")
    found = toxicity.labelled_documents(spark, docs, scratch)
    learned = {i for i in range(40) if zlib.crc32(str(i).encode()) % 5}
    want = {(None if i == 7 else f"words {i}", i % 2) for i in learned}
    assert {tuple(r) for r in found.collect()} == want
    assert 0 < toxicity.labelled_documents(spark, docs, scratch, max_rows=12).count() < len(want)
    none = toxicity.train(toxicity.labelled_documents(spark, docs.limit(0), scratch))
    scores = docs.select(toxicity.toxicity(F.col("text"), none).alias("s")).collect()
    assert len(scores) == 61 and all(0 <= r["s"] <= 1 for r in scores)


def test_addresses_with_very_long_parts():
    spans = personal_data.strict_spans("0" * 5000 + ".1.1.1 and 1.2.3.256")
    assert [(s.kind, s.start, s.end) for s in spans if s.kind == "ip"] == [("ip", 0, 5006)]


def test_archives_are_read_in_several_tasks(spark, scratch):
    rows = [(i, f"http://host/{i}", "<p>same</p>" if i % 3 else f"<p>{i}</p>") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    index = warc.write_archives(pages, f"{scratch}/archives")
    found = warc.read_archives(index)
    assert found.rdd.getNumPartitions() == index.select("bundle").distinct().count() > 1
    first = {}
    for page_id, _, html in rows:
        first.setdefault(html, page_id)
    want = {(i, len(h), base64.b32encode(hashlib.sha1(h.encode()).digest()).decode(),
             "response" if first[h] == i else "revisit", None if first[h] == i else first[h]) for i, _, h in rows}
    assert {tuple(r) for r in found.collect()} == want
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{scratch}/none")).count() == 0
