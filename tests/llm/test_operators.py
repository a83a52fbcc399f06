"""Each operator against a brute-force version, an exact round trip or held-out rows, on small invented tables.

All texts, pages and insults here are made up for the tests.
"""

import os
import random
import re
import time
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelens.llm import components, html_wrappers, language, mixing, near_text, near_vectors, packing, repetition, tokens, toxicity, warc
from farelens.llm.components import connected_components, joined_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", "  \n\t", "a", "x y", "Été!! 12's", "same row", "same row", "long " * 30_000]


def table(spark, texts):
    """Texts with a repeated key, a null key and columns named like outputs."""
    rows = [(None if i == 4 else i - (i == 7), t, "old", 5.0, True) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, kept boolean")


def smallest_reachable(nodes, links):
    lowest = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def babble(rng, count, syllables="ka lo mi ru te so vi na".split()):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count))


@pytest.mark.parametrize("most", [0, 250_000], ids=["rounds", "one task"])
def test_components_match_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(components, "MAX_IN_ONE_TASK", most)
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 140)] + [(None, 3)]
    table = spark.createDataFrame(links, "a long, b long")
    joined = joined_components(connected_components(table.where("a % 3 = 0")), table.where("coalesce(a, 0) % 3 != 0"))
    links = [(a, b) for a, b in links if a is not None and a != b]
    for result in (connected_components(table), joined):
        found = [(r.node, r.component) for r in result.collect()]
        assert len(found) == len(dict(found)) and dict(found) == smallest_reachable({n for link in links for n in link}, links)
    pairs = table.select(*[F.struct(F.lit(1).alias("hi"), F.col(c).alias("lo")).alias(c) for c in "ab"]).where("a.lo is not null")
    assert {(r.node.lo, r.component.lo) for r in connected_components(pairs).collect()} == set(found)


def test_repetition_counts(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + ["\n".join(babble(rng, rng.randint(0, 12), ["a", "b"]) for _ in range(12)) for _ in range(40)]
    found = repetition.repetition_rules(table(spark, texts).select("text", "kept")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = WORD.findall(row.text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(6):
        words = babble(rng, 120).split()
        for _ in range(8):  # copies with a few words changed, some of them similar enough
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 9])):
                copy[rng.randrange(len(copy))] = babble(rng, 1).upper() + "q"
            texts.append(" ".join(copy))
    found = near_text.near_duplicates(table(spark, texts)).collect()

    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    lowest = smallest_reachable(range(len(texts)), links)
    by_key = {r.doc_id: r for r in found if r.doc_id is not None}
    for i in set(range(len(texts))) - {4, 7}:
        assert (by_key[i].n_shingles, by_key[i].component_id, by_key[i].kept) == (len(sets[i]), lowest[i], lowest[i] == i)
    assert len(found) == len(texts)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    bases = rng.normal(size=(12, 24))
    vectors = [(b + rng.normal(size=24) * rng.choice([0, 0.1, 0.3])).astype(np.float32).astype(float).tolist() for b in np.repeat(bases, 10, axis=0)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24]
    rows = [(i, v, i % 2 if i % 17 else None) for i, v in enumerate(vectors + odd)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(i, j) for i, j in combinations(range(len(vectors)), 2) if rows[i][2] is not None and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93]
    lowest = smallest_reachable(range(len(rows)), links)
    counts = Counter(n for link in links for n in link)
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {i: (counts[i], lowest[i], lowest[i] == i) for i in range(len(rows))}


def test_bucket_recall_at_the_threshold():
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(2, 1500, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b /= np.linalg.norm(b, axis=1)[:, None]
    near = 0.93 * a + np.sqrt(1 - 0.93**2) * b
    shared = [len(np.intersect1d(x, y)) > 0 for x, y in zip(near_vectors.bucket_keys(a), near_vectors.bucket_keys(near))]
    assert np.mean(shared) > 0.99


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(8)
    sizes = {"a": 400, "b": 60, "é": 30, "z": 5, None: 90}
    rows = [(i, babble(rng, rng.randint(0, 40)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    source, held = {i: s for i, _, s in rows}, Counter()
    for i, text, s in rows:
        held[s] += len(text.split())
    order = sorted(s for s in sizes if s is not None) + [None]
    weight, left, target, open_ones = dict(zip(order, [5, 2, 1, 5, 2])), float(sum(held.values())), {}, set(order)
    while over := [s for s in open_ones if left * weight[s] / sum(weight[o] for o in open_ones) > 3 * held[s]]:
        for s in over:
            target[s] = 3 * held[s]
        open_ones -= set(over)
        left = sum(held.values()) - sum(target.values())
    target |= {s: left * weight[s] / sum(weight[o] for o in open_ones) for s in open_ones}
    taken = Counter()
    for r in found:
        assert 0 <= r.taken <= 3 * r.size and r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rng = random.Random(9)
    texts = ODD_TEXTS + ["it's 'tis 90's a,'s", "ΣΑΣ ς İ ǅ", "éa,́", "<|endoftext|> b", "x<|endoftext|>y <|ENDOFTEXT|>", "", "c", "a\x00b\x1cc"] + [babble(rng, rng.randint(1, 3000)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, path).collect()
    documents, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(documents.setdefault(p.doc_id, [])) == p.start
        documents[p.doc_id] += np.frombuffer(p.tokens, "<u4").tolist()
    assert documents == {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n & (n - 1) == 0 and n <= 2048 for n in sequences.values())


def test_remembered_words_take_little_memory(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = tokens.TextEncoder(file.read())
    rng = random.Random(12)
    words = sorted({"".join(rng.choices("aeiklmnorstu", k=9)) for _ in range(40_000)})
    texts = pa.array([" ".join(words[i::8]) for i in range(8)])
    encoder.encode(texts[:0])
    tracemalloc.start()
    try:
        ids, bounds = encoder.encode(texts)
        expected = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        del ids, bounds
        lists = tracemalloc.get_traced_memory()[0]
        encoder._forget()
        held = lists - tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 80 * len(words)
    plain = Tokenizer.from_file(path)
    assert expected == [plain.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]
    # Starting afresh changes no ids.
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 6_000)
    for text, known in zip(texts, expected):
        assert encoder.encode(pa.array([text.as_py()]))[0].tolist() == known


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 80
    rows = [(1, "http://a/1", big), (3, "http://a/3", big), (3, "http://a/3", big), (2, None, big), (None, "u\r\nX: y", big), (5, "v", "small"), (6, "v", "small"), (7, "n", None), (8, "e", "")]
    path = warc.new_archive_path(str(tmp_path))
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    records = warc.read_archives(spark, path)
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in records.collect())
    revisit = lambda page: (page, "revisit", "3")
    assert kinds == Counter([("3", "response", None), revisit("3"), revisit("1"), revisit("2"), revisit(None)] + [(str(i), "response", None) for i in (5, 6, 7, 8)])
    restored = Counter((r.page_id, bytes(r.payload).decode(), r.payload_bytes) for r in warc.resolve_revisits(records).collect())
    assert restored == Counter((None if i is None else str(i), h or "", len((h or "").encode())) for i, _, h in rows)


def test_page_text(spark):
    frame = "<html><head><title>t</title></head><body><header>Top</header><div class='side-bar sidebar'>Side</div>{}<div id=comments>Nice</div><footer>&copy;</footer>"
    pages = [
        (1, "http://a.org/1", frame.format("<article><h1>One &amp;  two</h1><p>A <b>bold</b>\nmove<p>Next<br>line<script>x='</p>'</script><form>Mail</form></article>")),
        (2, "http://a.org/2", frame.format("<div class=notice>Cookies</div><article><p>Alone</article>")),
        (3, "http://b.org/1", "<div>Same head</div><div><p>First story</p></div>"),
        (4, "http://b.org/2", "<div>Same head</div><div><p>Second &lt;story&gt;</p></div>"),
        (5, None, None), (6, "", ""), (7, "http://c.org", "plain"), (8, "http://c.org", "<p title='>"),
    ]
    found = html_wrappers.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == "One & two\nA bold move\nNext line" and texts[2] == "Alone"
    assert texts[3] == "First story" and texts[4] == "Second <story>"
    assert texts[5] == texts[6] == "" and texts[7] == "plain"


def test_page_text_of_mixed_templates(spark):
    hosts = ["http://mixed.org/", None]
    bodies = ["<article><p>In an article</article>", "<main><p>In main</main>", "<div class=entry><p>In an entry</div>", "<div><h1>Plain</h1><p>Without a mark</div>"]
    pages = [(f"{h}", h and f"{h}{i}", f"<body><div>Shop</div>{b}<footer>End</footer>") for h in hosts for i, b in enumerate(bodies)]
    found = html_wrappers.extract_text(spark.createDataFrame(pages, "host string, url string, html string")).collect()
    for host in hosts:
        texts = {r.text for r in found if r.host == f"{host}"}
        assert {"In an article", "In main", "In an entry"} < texts and any("Plain\nWithout a mark" in t for t in texts)


@pytest.mark.parametrize("page", [
    "<body class='right-sidebar'><nav>Menu</nav><article><p>{}</article><div class=sidebar>Links</div>",
    "<body><form action=x><div class=menu>Menu</div><h1>{}</h1></form>",
    "<body><div class='content social'><p>{}</div><div class=footer>Links</div>",
    "<body><article class='post has-comments'><p>{}</article><div id=comments><article class=comment>Nice work, and a long remark on it</article></div>",
    "<body><div class='with-sidebar'><main>{}</main></div><div class=related><article class=card>Next</article></div><ol class=comments><li>A very long remark</ol>",
], ids=["body", "form", "social", "comments", "related"])
def test_an_article_is_kept_whatever_its_surroundings_are_called(spark, page):
    story = "A story of {} words in a row"
    pages = [(i, f"http://host{i // 2}.org", page.format(story.format(i))) for i in range(4)]
    found = html_wrappers.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: story.format(i) for i, *_ in pages}


def test_other_pages_of_a_host_tell_what_surrounds_a_text(spark):
    page = "<div><b>Our daily bread</b><p>{}</p><i>All the rest</i></div>"
    pages = [(1, "http://two.org/1", page.format("First story")), (2, "http://two.org/2", page.format("Second story")), (3, "http://one.org", page.format("First story"))]
    found = html_wrappers.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "First story", 2: "Second story", 3: "Our daily bread\nFirst story\nAll the rest"}


@pytest.mark.parametrize("page", ["<b>" * 10_000 + "deep", "<div>" * 10_000 + "deep", "<a title=\"x " * 100_000 + "><p>deep", "<a title='x" * 100_001, "<! " * 100_000, "x <y and z"])
def test_broken_pages_take_seconds(page):
    started = time.monotonic()
    tree = html_wrappers.parse(page)
    html_wrappers.article_labels(html_wrappers.merge(*[html_wrappers.as_wrapper(tree, i) for i in range(2)]))
    text = html_wrappers.main_text(page, [], [], [])
    assert time.monotonic() - started < 5 and (not page.endswith("deep") or text == "deep") and (page[0] != "x" or text == page)


def test_page_text_of_hosts_with_one_page(spark):
    page, story = "<h1>Title</h1><p>One paragraph</p>", "word " * 60
    framed = f"<div><b>Monday</b></div><table><tr><td><div><p>{story}<p>{story}</div></table>"
    pages = [(1, "http://one.org", page), (2, "http://copies.org/1", page), (3, "http://copies.org/2", page), (4, "http://framed.org", framed)]
    found = html_wrappers.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == texts[2] == texts[3] == "Title\nOne paragraph"
    assert texts[4] == f"{story.strip()}\n{story.strip()}"


def test_language_on_held_out_texts(spark):
    rng = random.Random(10)
    tongues = {"aa": "ka lo mi ru".split(), "bb": "sch ung eit ver".split(), "cc": "eau oir que tion".split()}
    rows = [(babble(rng, rng.randint(5, 60), tongues[t]), t) for t in rng.choices(list(tongues), k=600)]
    model = language.fit_language(spark.createDataFrame(rows[:400] + [(None, "aa"), ("x", None)], "text string, lang string"))
    found = language.predict_language(spark.createDataFrame(rows[400:], "text string, lang string"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = language.predict_language(table(spark, ODD_TEXTS), model).collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1 for r in odd)
    empty = language.fit_language(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.predict_language(table(spark, ODD_TEXTS), empty).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rng = random.Random(14)
    tongues = {"aa": "ka lo mi ru".split(), "bb": "sch ung eit ver".split(), "cc": "eau oir que tion".split(), "dd": "zyx wyz xyw".split()}
    draw = lambda t, n: [(babble(rng, 30, tongues[t]), t) for _ in range(n)]
    rows = draw("aa", 3000) + draw("bb", 1500) + draw("cc", 12) + draw("dd", 1) * 40
    model = language.fit_language(spark.createDataFrame(rows, "text string, lang string"), 200)
    assert model.languages == list(tongues)
    found = language.predict_language(spark.createDataFrame([r for t in tongues for r in draw(t, 30)], "text string, lang string"), model).collect()
    for tongue in ("aa", "bb", "cc"):
        assert np.mean([r.lang_pred == tongue for r in found if r.lang == tongue]) > 0.9


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(11)
    rows = []
    for i in range(900):
        words = babble(rng, rng.randint(20, 150)).split()
        if i % 4 == 0:
            for _ in range(3):  # invented insults with endings that training may not have seen
                words[rng.randrange(len(words))] = "grobzz" + rng.choice("abcdefgh")
        rows.append((" ".join(words), i % 4 == 0))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:600] + [(None, True), ("x", None)], "text string, toxic boolean"))
    found = toxicity.score_toxicity(spark.createDataFrame(rows[600:], "text string, toxic boolean"), model).collect()
    assert np.mean([(r.score >= 0.7) == r.toxic for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(table(spark, ODD_TEXTS), model).collect())
    nothing = toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic boolean"))
    assert nothing.score(pa.array(["a", None]))[0].to_pylist() == [0.5, 0.5]
