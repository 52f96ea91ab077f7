"""Corpus operators on small made-up texts, against brute force and the public tokenizers."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orebody.llm import exact_dedup, html_text, ngram_join, packing, piece_encoding, quality, repeated_text

SCHEMA = "doc_id bigint, text string, lang string, block bigint, digest string"
rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]


def passage(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, a shared passage, nulls, repeated rows and keys."""
    shared, base = passage(30), passage(80)
    made = [(i, passage(rng.randint(1, 120)), "en", i, None) for i in range(30)]
    made += [(40 + i, f"{passage(10)} {shared} {passage(10)}", None, 1, "x") for i in range(5)]
    made += [(50 + i, " ".join([passage(1), *base.split()[1:]]), "en", 1, "x") for i in range(6)]
    made += [(60, made[3][1].upper(), None, None, None), (61, made[3][1], "fr", 1, "x"), (61, made[3][1], "fr", 1, "x")]
    return made + [(70, None, "en", 1, "x"), (71, "", "en", 1, "x"), (None, passage(20), None, 1, "x"), (72, "ab\n 日本 😀", "en", 1, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    lower = str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)
    groups: dict[str, list] = {}
    for key, text, *_ in rows:
        groups.setdefault((text or "").translate(lower), []).append(key)
    want = []
    for members in groups.values():
        keep = max((m for m in members if m is not None), default=None)
        want += [(m, keep, len(members), m == keep) for m in members]
    got = [tuple(r)[:4] for r in exact_dedup.mark_exact_duplicates(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.mark_exact_duplicates(empty).count() == exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_arrivals_spread_over_blocks_without_a_history(spark, monkeypatch):
    sizes, merge = spark.sparkContext.accumulator(0), exact_dedup._merge_block

    def counted(arrivals, index):
        sizes.add(1)
        return merge(arrivals, index)

    monkeypatch.setattr(exact_dedup, "_merge_block", counted)
    rows = spark.range(400).select(exact_dedup.text_digest(F.col("id").cast("string")).alias("digest"), "id")
    arrivals = exact_dedup.entries(rows, "digest", "id")
    merged = exact_dedup.merge_into_history(arrivals.limit(0), arrivals, block_rows=20).collect()
    assert sorted(r.winner for r in merged) == list(range(400)) and sizes.value == 20


def test_perfect_hash_fills_every_slot():
    import numpy as np

    for n in (1, 2, 3, 50, 1024):
        digests = np.frombuffer(np.random.default_rng(n).bytes(32 * n), np.uint8).reshape(n, 32)
        assert sorted(exact_dedup.build_slots(digests)[1]) == list(range(n))


def test_repeated_text_equals_brute_force(docs, rows, empty):
    texts = sorted(((repeated_text.LAST if k is None else k, (t or "").encode()) for k, t, *_ in rows))
    first: dict[bytes, int] = {}
    for key, text in texts:
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], key)
    want = []
    for key, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < key:
                gone[i : i + 50] = b"\1" * 50
        want.append((None if key == repeated_text.LAST else key, bytes(b for b, g in zip(text, gone, strict=True) if not g), len(text), sum(gone)))
    got = repeated_text.remove_repeated_text(docs).select("doc_id", "kept", "n_bytes", "n_removed").collect()
    assert sorted(((r[0], bytes(r[1]), r[2], r[3]) for r in got), key=repr) == sorted(want, key=repr)
    cut = repeated_text.cut_repeated_text(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_similar_classes_equal_brute_force(docs, rows, empty):
    sets = {}
    for key, text, *_ in rows:
        words = (text or "").lower().split()
        if key is not None:
            sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in sets}
    blank = [k for k, s in sets.items() if not s]
    for _ in range(len(sets)):
        for a, x in sets.items():
            for b, y in sets.items():
                if (a in blank and b in blank) or (x and y and len(x & y) >= 0.8 * len(x | y)):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: r.class_id for r in ngram_join.similar_text_classes(docs).collect()}
    assert got == label
    assert ngram_join.similar_text_classes(empty).count() == 0


@pytest.mark.parametrize("block", [512, 4])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    # Made-up edited copies: each has up to 9 of 90 words changed at one end, so that some pairs are too far apart.
    base = passage(90).split()
    texts = [" ".join([*(f"n{i}" for _ in range(i % 10)), *base[i % 10 :]]) for i in range(20)]
    texts += [" ".join([*base[: 90 - i], *(f"m{i}" for _ in range(i))]) for i in range(1, 10)]
    texts += [texts[5].upper(), passage(40), "", "one two", "one  two"]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := t.lower().split()) else set() for t in texts]
    want = {
        a: len({texts[b].lower() for b, y in enumerate(sets) if x and len(x & y) >= 0.8 * len(x | y)} - {texts[a].lower()})
        for a, x in enumerate(sets)
    }
    assert len(set(want.values())) > 3
    got = ngram_join.similar_text_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.n_links for r in got.collect()} == want


def test_chosen_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, rows = ngram_join.choose_bands(threshold, 0.99)
        assert 1 - (1 - threshold**rows) ** bands >= 0.99


def test_packing_places_every_id_once(docs, rows, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, folder, keep_ids=True).toPandas()
    want = sorted(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)
    assert sorted(got["doc_tokens"]) == want and got["length"].sum() == sum(want)
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert list(pieces["offset"]) == [0, *pieces["length"].cumsum()][:-1] and pieces["length"].sum() <= 1024
    assert packing.pack_documents(empty, folder).count() == 0


def test_histogram_packs_hold_all_lengths():
    counts = {700: 50, 324: 20, 100: 333, 7: 90, 1024: 3}
    packs = packing.pack_histogram(counts)
    assert all(sum(lengths) <= 1024 for lengths, _ in packs)
    assert {n: sum(lengths.count(n) * times for lengths, times in packs) for n in counts} == counts


def test_encoding_equals_the_public_encoder(spark, docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    odd = spark.createDataFrame([(i, t, "", 0, "") for i, t in enumerate(["  a  b ", "\n\tx", "a" * 70, "ﬁ日😀", "def f():\n        return 1"])], SCHEMA)
    both = docs.union(odd)
    got = piece_encoding.encode_texts(both, path).withColumn("back", piece_encoding.decode_ids(F.col("ids"), path)).collect()
    want = [(r.doc_id, model.encode(r.text) if r.text else [], r.text or "") for r in both.collect()]
    assert sorted(((r.doc_id, list(r.ids or []), r.back or "") for r in got), key=repr) == sorted(want, key=repr)
    assert piece_encoding.encode_texts(empty, path).count() == 0


def test_words_of_a_block_are_no_objects_each():
    texts = pa.chunked_array([["to be  or not to be " * 10_000] * 5, [None, ""]])
    tracemalloc.start()
    spans, numbers, words = piece_encoding._words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    begin, end = spans[0]
    assert [words[int(n)].as_py() for n in numbers[begin:end][:7]] == ["▁to", "▁be", "▁▁or", "▁not", "▁to", "▁be", "▁to"]
    assert [end - begin for begin, end in spans[-2:]] == [0, 0]
    assert peak < texts.nbytes


def test_quality_separates_noise_and_takes_any_text(spark, empty):
    # Made-up noise: repeated words in capitals with symbols.
    made = [(i, passage(60) if i % 2 else f"{passage(1).upper()}!! " * 60, "en", 1, "x") for i in range(600)]
    docs = spark.createDataFrame(made, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(600)], "doc_id bigint, quality int, toxic int")
    model = quality.train_quality(docs, labels)
    scored = quality.score_quality(docs, model).where(quality.held_out("doc_id")).collect()
    assert scored and all((r.quality_score >= 0.5) == (r.doc_id % 2 == 1) for r in scored)
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "", 1, "")], SCHEMA)
    assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.train_quality(empty, labels).score(quality.np.zeros((1, len(quality.FEATURES))))[0] == 0.5


def test_main_text(spark):
    # Made-up pages: one marks its article, the others share the lines of their site.
    marked = "<nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>T&amp;t</h1><p>One<b> two</b>.<br>Three<p>Four</article><footer>f</footer>"
    site = "<div>Site name</div><p>{}</p><div class=sidebar>s</div><p>All rights</p><script>var p='</p>';</script>"
    pages = [(1, "http://a.org/x", marked), (2, "http://b.org/1", site.format("First")), (3, "http://b.org/2", site.format("Second")), (4, None, None), (5, "b", "")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "T&t One two. Three Four", 2: "First", 3: "Second", 4: "", 5: ""}


def test_marked_articles_are_differenced_too(spark):
    # Made-up pages of one site: a line of links and a quoted sentence stand in both articles.
    page = "<article><h1>{}</h1><p><a href='/s'>Share</a> &middot; <a href='/p'>Print</a></p><p>Quoted <a href='/q'>here</a>.</p></article>"
    rows = [(1, "http://a.org/1", page.format("One")), (1, "http://a.org/1", page.format("One")), (2, "http://a.org/2", page.format("Two")), (3, "http://b.org/", page.format("Alone"))]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    alone = "Alone Share · Print Quoted here."
    assert [(r.text, r.n_shared) for r in got] == [("One Quoted here.", 2), ("One Quoted here.", 2), ("Two Quoted here.", 2), (alone, 0)]


@pytest.mark.parametrize(
    "page",
    [
        '<div class="page has-sidebar"><article>{}</article></div>',
        '<article class="post comments-open">{}</article>',
        '<main class="with-sidebar">{}</main>',
        '<form id="page"><div>Menu</div><article>{}</article></form>',
        '<div class="sidebar"><article>{}</article></div>',
        '<div class="widget"><main>{}</main></div><div class="widget"><article>Teaser</article></div>',
        '<article><div class="article-header"><h1>Head</h1></div><p>Text</p><div class="share">Share</div></article>',
        '<article>{}<div id="comments"><article>Comment</article></div></article><aside><article>Teaser</article></aside>',
        '<div class="ad">Buy<article>{}<div>.</div></article>',
        '<article>{}<div class="ad-slot">Buy</div><p class="cookie-notice">Cookies</p><ol class="comment-list"><li>Nice</ol></article>',
    ],
)
def test_marked_articles_stay_whole(page):
    lines, marked = html_text.page_lines(page.format("<h1>Head</h1><p>Text</p>"))
    assert marked and [x for x in lines if x != "."] == ["Head", "Text"]


def test_long_white_space_is_packed(spark):
    text = "a" + " " * 1_000_000 + "b"
    docs = spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    got = packing.token_pieces(docs, folder, keep_ids=True).where("doc_id = 1").orderBy("nth", "start").collect()
    public = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert {r.doc_tokens for r in got} == {len(public) + 1} and sum(r.length for r in got) == 2 * (len(public) + 1)
    assert {r.ids for r in got if r.start == 0} == {np.array(public[:1024], "<u2").tobytes()}


def test_sample_buckets_are_even():
    hashes = np.random.default_rng(1).integers(0, 2**64, 200_000, dtype=np.uint64)
    least = repeated_text.sliding_least(hashes, 27)
    made = repeated_text.Sorted(least, np.zeros(len(least), dtype=np.int64)).rows(0, np.zeros(len(np.unique(least)), dtype=np.int64), 20, 27)
    sizes = [len(repeated_text._unplanes(d)) for d in made["docs"]]
    assert len(sizes) == 20 and max(sizes) < 1.5 * min(sizes) and sum(sizes) == len(np.unique(least))
