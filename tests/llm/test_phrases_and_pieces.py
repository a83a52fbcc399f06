"""Stock phrases by brute force, gap-filling texts by restoring them, sentence pieces by the library's own encoder.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farelens.llm import infilling, phrases, queries, sentence_pieces

ODD_TEXTS = [None, "", "  \n\t", "a", "x y", "Été!! 12's", "same row", "same row", "long " * 30_000, "<P> is here", "é🏴é\x00", "<", "▁ ▁▁  a", "<s> </s> <0x0A>"]


def babble(rng, count):
    return "".join(rng.choice(["ab ", "AB ", "cd  ", "ef\t", "g ", "h", "é ", ". ", "\n", "ab cd ef "]) for _ in range(count))


def brute_phrases(rows, longest, least, top, percent):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            sizes[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    found = []
    for lang, held in counts.items():
        often = {p: a for p, a in held.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in often.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and inside(q) and 100 * f >= percent * a for q, f in often.items()):
                continue
            cuts = [(10**6 * a * a // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, l, r, sizes[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("longest, top", [(3, 2000), (4, 7), (2, 5)])
def test_phrases_match_brute_force(spark, longest, top):
    rng = random.Random(longest)
    rows = [(t, None) for t in ODD_TEXTS] + [(babble(rng, rng.randint(0, 60)), rng.choice(["en", "de", None, "und"])) for _ in range(120)]
    table = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n int, phrase string")
    found = phrases.stock_phrases(table, longest=longest, top=top)
    assert sorted(map(tuple, found.collect())) == brute_phrases(rows, longest, 10, top, 50)


def test_a_full_filter_of_pairs_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 64)
    rng = random.Random(9)
    rows = [(babble(rng, 80), "en") for _ in range(60)]
    found = phrases.stock_phrases(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(map(tuple, found.collect())) == brute_phrases(rows, 3, 10, 2000, 50)


def test_phrase_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "a b", 2, 3 * 10**11 + 1), ("en", "a", 1, 7), ("en", "b", 1, 5 * 10**11)]
    monkeypatch.setattr(phrases, "count_edges", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, words long, n long"))
    row = phrases.stock_phrases(spark.createDataFrame([("", "en")], "text string, lang string")).first()
    a, l, r = 3 * 10**11 + 1, 3 * 10**11 + 8, 5 * 10**11
    assert (row.a, row.l, row.r, row.score) == (a, l, r, 10**6 * a * a // (l * r))


def expected_form(key, text):
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return "plain", None, None, text
    start, stop = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    before, middle, after = text[:start], text[start:stop], text[stop:]
    if h4 % 100 < 20:
        return "spm", start, stop - start, f"<S>{after}<P>{before}<M>{middle}"
    return "psm", start, stop - start, f"<P>{before}<S>{after}<M>{middle}"


def test_gap_filling_texts_follow_the_draws_and_restore(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS * 8 + [babble(rng, rng.randint(1, 40)) + rng.choice(["<", "<P", "S>"]) for _ in range(200)]
    rows = [(None if i == 3 else i, t, "old", "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, form string, output string")
    made = infilling.fill_in_middle(table).withColumn("restored", infilling.original_text(F.col("output"), F.col("form")))
    found = {r.doc_id: r for r in made.collect()}
    assert len(found) == len(texts)
    for key, text, *_ in rows:
        row = found[key]
        assert row.restored == (text or "") and row.n == len(text or "")
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == expected_form("" if key is None else key, text or "")
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}


def test_gaps_can_keep_letters_and_accents_together(spark):
    made = infilling.fill_in_middle(spark.createDataFrame([(i, "é" * 5) for i in range(40)], "doc_id long, text string"), unit=r"\X").collect()
    assert all(r.n == 5 and (r.form == "plain" or r.prefix_chars % 2 == r.middle_chars % 2 == 0) for r in made)


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECES_FILE), "rb") as file:
        return file.read()


def test_pieces_equal_the_library(spark, definition):
    rng, library = random.Random(5), SentencePieceProcessor(model_proto=definition)
    known = [library.id_to_piece(i) for i in range(300, 32000)]
    texts = ODD_TEXTS + ["".join(rng.choices(known, k=rng.randint(1, 25))).replace("▁", " ") for _ in range(1500)]
    texts += ["".join(rng.choices("aeinrst 1.\n", k=rng.randint(1, 80))) for _ in range(500)] + ["ab" * 20_000 + "鿿" * 50]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = sentence_pieces.encode_pieces(table, definition)
    assert encoded.columns == ["doc_id", "text", "ids"]
    for found in (sentence_pieces.decode_pieces(encoded, definition), sentence_pieces.encode_pieces(table, definition, with_decoded=True)):
        for row in found.collect():
            ids = library.encode(row.text or "")
            assert row.ids == ids and row.decoded == library.decode(ids)


def test_other_models_are_refused(definition):
    from sentencepiece.sentencepiece_model_pb2 import ModelProto
    model = ModelProto.FromString(definition)
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError):
        sentence_pieces.PieceEncoder(model.SerializeToString())
