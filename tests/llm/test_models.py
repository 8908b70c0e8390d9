"""Learned operators: held-out accuracy, exact baselines and page text."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventlake.llm import attention, language_model, main_text, quality

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_quality_tells_unseen_texts_apart(spark, docs):
    # Made-up prose and made-up junk.
    rng = random.Random(2)
    words = ["".join(rng.choices("abdeilmnorst", k=rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for n in range(400):
        text = rng.choices(words, k=80)
        good = n % 3 > 0
        rows.append((n, " ".join(text) + "." if good else " | ".join(w.upper() + "!!" for w in text), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(table, table.filter("doc_id % 4 != 2"))
    scores = {r.doc_id: r.score for r in quality.score_documents(table, model).collect()}
    held_out = [(scores[n] >= quality.THRESHOLD) == good for n, _, good in rows if n % 4 == 2]
    assert sum(held_out) >= 0.98 * len(held_out)
    assert quality.keep_good(table, model).schema == table.schema
    assert all(0 <= r.score <= 1 for r in quality.score_documents(docs, model).collect())
    assert quality.keep_good(docs.limit(0), model).count() == 0
    nothing = quality.fit(table, table.limit(0))
    assert {r.score for r in quality.score_documents(docs, nothing).collect()} == {0.5}


def test_without_labels_of_both_kinds_all_rows_stay(spark, docs):
    ids = docs.filter("doc_id < 40").select("doc_id")
    for labels in (ids.limit(0), ids):
        model = quality.fit(docs, labels.withColumn("quality", F.lit(1)))
        assert quality.keep_good(docs, model).count() == docs.count()


def test_contradicting_labels_teach_nothing(spark, docs):
    labels = docs.filter("doc_id < 40").select("doc_id")
    both = labels.withColumn("quality", F.lit(1)).union(labels.withColumn("quality", F.lit(0)))
    assert not quality.fit(docs, both).learned


def test_baseline_equals_word_counts(docs, word_vocabulary, monkeypatch):
    monkeypatch.setattr(language_model, "START_STEPS", 20)
    monkeypatch.setattr(language_model, "FREQUENT", 5)
    held_out = F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))
    got = language_model.score_texts(docs, held_out, word_vocabulary).collect()
    texts = [((r.text or "").translate(LOWER).encode().split() + [b"end"], r.doc_id) for r in docs.collect()]
    counts = Counter(w for words, i in texts if i is None or i % 5 != 2 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    want = Counter((i, len(w), sum(x in counts for x in w), total,
                    round(sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in w), 5))
                   for w, i in texts)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5))
                   for r in got) == want
    assert all(r.score < 0 for r in got)


def test_words_are_worked_out_once_whatever_marks_follow(word_vocabulary, monkeypatch):
    text = "Green green. GREEN, green?! don't end.' 42. Öl, été. a.b. <|endoftext|>. ... ½. \x01a"
    words = language_model.Words(word_vocabulary)
    hashes, ids = words.read(text)
    want = words.encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == [*want, language_model.END_ID]
    assert len(hashes) == len(text.split()) + 1
    monkeypatch.setattr(words.encoder, "model", None)  # no further word of letters can be worked out
    assert words.read("GREEN...")[1][0] == ids[0]


def test_words_stay_right_when_some_are_forgotten(word_vocabulary, monkeypatch):
    monkeypatch.setattr(language_model, "REMEMBER", 4)
    words = language_model.Words(word_vocabulary)
    for text in ("the river. of stone", "a quick, blue lamp", "the river, seven") * 2:
        want = words.encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert words.read(text)[1].tolist() == [*want, language_model.END_ID]


def test_steps_use_their_memory_again():
    network, classes = made_up_network()
    rows = np.resize(attention.windows(classes), (attention.BATCH, attention.CONTEXT + 1))
    for step in (lambda: network.train(rows, 0.001), lambda: network.log_probabilities(rows)):
        step()
        tracemalloc.start()
        step()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 1_500_000


def test_network_learns_an_order_and_scores_each_id_once():
    classes = np.tile(np.arange(6), 40)
    rows = attention.windows(classes)
    fresh = rows[:, -attention.FRESH:].ravel()
    assert fresh[fresh >= 0].tolist() == classes.tolist()
    network = attention.Network(shares=np.full(attention.CLASSES, 1 / attention.CLASSES))
    before = network.log_probabilities(rows).sum()
    network.fit(rows, 60, 0.01)
    assert network.log_probabilities(rows).sum() > 0.2 * before


def test_every_id_is_trained_on_once(monkeypatch):
    trained = []
    monkeypatch.setattr(attention.Network, "train", lambda self, rows, rate: trained.append(rows))
    documents = [np.arange(n, n + 5000) % 250 for n in range(60)]
    network = attention.Network(shares=np.full(attention.CLASSES, 1 / attention.CLASSES))
    seen = language_model.refine(network, documents)
    rows = np.concatenate(trained)
    assert seen == len(rows) > 64 * attention.BATCH
    targets, want = rows[:, 1:], np.concatenate(documents)
    assert np.bincount(targets[targets >= 0]).tolist() == np.bincount(want).tolist()
    pairs = Counter(zip(rows[:, :-1][targets >= 0].tolist(), targets[targets >= 0].tolist()))
    assert pairs == Counter(pair for classes in documents for pair in zip(
        [attention.CLASSES, *classes.tolist()], classes.tolist()))


def made_up_network():
    random = np.random.default_rng(3)
    network = attention.Network(shares=np.full(attention.CLASSES, 1 / attention.CLASSES))
    for values in network.w.values():
        values += random.standard_normal(values.shape).astype(np.float32) / 5
    return network, random.integers(0, attention.CLASSES, 1000)


def plain_log_probability(network, window):
    """The last target's natural log probability, place by place in double precision."""
    w = {name: values.astype(float) for name, values in network.w.items()}
    parts = [((w["embed"][c] + w["place"][n]) @ w["mix"]).reshape(4, -1) for n, c in enumerate(window[:-1])]
    ask, own = parts[-1][:2]
    weights = np.array([math.exp(ask @ answer) for _, _, answer, _ in parts])
    hidden = np.tanh(own + sum(share * part[3] for share, part in zip(weights / weights.sum(), parts)))
    section, inside = divmod(int(window[-1]), attention.SECTION)
    first = hidden @ w["section"] + w["section_bias"]
    second = hidden @ w["inside"][section] + w["inside_bias"][section]
    return first[section] - math.log(np.exp(first).sum()) + second[inside] - math.log(np.exp(second).sum())


def test_scores_equal_the_plain_network():
    network, classes = made_up_network()
    rows = attention.windows(classes)
    found = network.log_probabilities(rows)
    assert np.allclose(found[:, -1], [
        plain_log_probability(network, row) if row[-1] >= 0 else 0 for row in rows], atol=1e-4)


def test_probabilities_of_all_classes_add_up_to_one():
    network, classes = made_up_network()
    rows = np.repeat(attention.windows(classes)[3:4], attention.CLASSES, axis=0)
    rows[:, -1] = np.arange(attention.CLASSES)
    assert math.isclose(np.exp(network.log_probabilities(rows)[:, -1].astype(float)).sum(), 1, rel_tol=1e-4)


def test_steps_follow_the_slope_of_the_plain_network():
    network, classes = made_up_network()
    row = attention.windows(classes, attention.CONTEXT)[0]

    def loss():
        return -np.mean([plain_log_probability(network, row[:n + 2]) for n in range(attention.CONTEXT)])

    trained = attention.Network(network.flat())
    trained.train(row[None], 0.0)
    for name in trained.w:
        at = np.unravel_index(np.abs(trained.mean[name]).argmax(), trained.mean[name].shape)
        step = []
        for change in (0.02, -0.04):
            network.w[name][at] += change
            step.append(loss())
        network.w[name][at] += 0.02
        assert math.isclose((step[0] - step[1]) / 0.04, trained.mean[name][at] * 10, rel_tol=0.02)


def test_neighbours_are_counted_in_all_documents(spark):
    texts = [np.array([n, n + 1, 5, n], "<u2") for n in range(2500)]
    rows = spark.createDataFrame([(bytearray(ids.tobytes()),) for ids in texts], "ids binary").repartition(3)
    columns = np.arange(3000) % attention.NEIGHBOURS
    got = language_model.count_places(
        rows, lambda ids: attention.neighbours(ids, columns), 3000 * attention.BESIDE)
    assert got.sum() == 6 * len(texts)
    assert (got.reshape(3000, -1)[:2501].sum(1) > 0).all()


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><a href="/">Home</a> <a href="/x">More</a></nav><div class="ad">Buy now, buy very cheap things here</div>
<article><h1>A &amp; B</h1><p>First  <b>bold</b>\nline of the text.<p>Second one,<br>still the same.
<div class="promo">Read this other thing</div><ul><li>One more point at the end of it</li></ul></article>
<div id="comments"><p>Nice text, thank you so much for it</p></div><footer>&copy; me</footer></body></html>"""


def test_main_text(spark):
    want = "A & B\nFirst bold line of the text.\nSecond one, still the same.\nOne more point at the end of it"
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p"), (4, "w", "plain words only")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = main_text.extract(pages, main_text.fit(pages)).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == [
        (1, want, len(want)), (2, "", 0), (3, "", 0), (4, "<p", 2), (4, "plain words only", 16)]
    assert main_text.extract(pages.limit(0), main_text.fit(pages.limit(0))).count() == 0


def test_boilerplate_inside_an_article_cuts_nothing_off():
    def words(name, count):
        return " ".join([name] * count)

    aside = "<aside>" + "<p><a href=x>advert</a></p>" * 60 + "</aside>"
    for first, last in ((300, 40), (20, 300)):
        page = f"<article><p>{words('first', first)}</p>{aside}<p>{words('last', last)}</p></article>"
        assert main_text.main_text(page, {}) == f"{words('first', first)}\n{words('last', last)}"


def test_a_wrapper_named_like_boilerplate_keeps_its_text():
    text = " ".join(["word"] * 50)
    page = "{}<nav>Home</nav><{}><p>" + text + "</p><div class=share>Share this</div></{}>{}"
    for before, after in (("<body class='no sidebar'>", "</body>"), ("<form>", "</form>"),
                          ("<div class='page with-banner'>", "</div>")):
        for tag in ("article", "div"):
            assert main_text.main_text(page.format(before, tag, tag, after), {"form": -1.0}) == text


def test_sections_are_learned_from_marked_pages():
    page = "<div class=zone>{}</div><main><p>{}</p></main>".format("other words " * 9, "own words " * 9)
    weights = main_text.learn([page])
    assert {name: score for name, score in weights.items() if "<" not in name} == {"div zone": -1.0}
    assert main_text.main_text(page.replace("main>", "div>"), weights) == " ".join(["own words"] * 9)


def test_tags_cost_what_labelled_pages_show():
    weights = main_text.learn(["<ul><li><i>a</i></ul>b<main><p>one two<p>three</main>"] * 100)
    assert weights["<i>"] < -0.8
    assert weights["<li>"] < -0.8 and -0.1 < weights["<p>"] < 0
    menu, text = "<li><i>x</i>" * 3, "<p>" + "word " * 20
    found = [main_text.main_text(menu + text, scores).count("x") for scores in (weights, {})]
    assert found[0] < found[1] == 3


def test_text_in_wrappers_inside_an_article_stays():
    text, own = "<p>" + "word " * 200 + "</p>", ("word " * 200).strip()
    small = "<div class=share>Share this now</div>"
    for page in ("<main><div class='row with-sidebar'>{}</div></main>", "<main><form>{}</form></main>",
                 "<article><div class='post widget'>{}</div></article>",
                 "<article><form><div class='post widget'>{}</div></form></article>"):
        assert main_text.main_text(page.format(text + small), {}) == own
    titled = "<article><header><h1>A title</h1><p>By me</p></header><div class='post widget'>{}</div></article>"
    assert main_text.main_text(titled.format(text + small), {}) == "A title\n" + own


def test_comments_longer_than_their_article_go():
    comments = "<div class=comments>" + "<p>I say so too</p>" * 200 + "</div>"
    page = "<article><h1>A title</h1><p>" + "word " * 80 + "</p>" + comments + "</article>"
    assert main_text.main_text(page, {}) == "A title\n" + ("word " * 80).strip()
