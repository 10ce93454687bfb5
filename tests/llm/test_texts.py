"""Operators on single texts: exact copies, tokens, languages, toxicity, benchmark items, main text."""

import base64
import hashlib
import os
import random
import time

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from eventlens.llm import byte_bpe, decontaminate, exact_dedup, jobs, language, main_text, toxicity

ODD = [(1, None), (2, ""), (3, " \n"), (4, "Don't  stop\t12345 naïve café 日本語 🙂!?"), (4, "Don't  stop\t12345 naïve café 日本語 🙂!?"), (None, "a"), (6, "ab " * 30000), (7, "x" * 5000)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumns({"score": F.lit("x"), "keep_id": F.lit(None).cast("int"), "item_id": F.lit(1)})


def test_exact_copies(odd):
    found = [tuple(r) for r in exact_dedup.exact_duplicates(odd).collect()]
    groups = {}
    for doc_id, text in ODD:
        groups.setdefault(text or "", []).append(doc_id)
    expected = []
    for doc_id, text in ODD:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        expected.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    kept = exact_dedup.keep_one(odd)
    assert kept.columns == odd.columns and sorted((r.doc_id or 0 for r in kept.collect())) == [0, 2, 3, 4, 6, 7]
    assert exact_dedup.exact_duplicates(odd.limit(0)).count() == 0


def test_full_tables_spill_and_lose_nothing():
    r = random.Random(1)
    rows = [(str(r.randrange(3000)).encode() * 5, k, 1) for k in range(9000)]
    expected = {}
    for text, k, _ in rows:
        expected[text] = (k, expected.get(text, (0, 0))[1] + 1)
    found = list(exact_dedup.collapse(iter(rows), most=5000))
    assert len(found) == len(expected) and {t: (k, n) for t, k, n in found} == expected


def test_tokens_equal_the_public_tokeniser(odd):
    path = jobs.rank_file()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = byte_bpe.load_model(path)
    expected = sorted(((i, b"".join(x.to_bytes(4, "little") for x in known.encode_ordinary(t or ""))) for i, t in ODD), key=repr)
    encoded = byte_bpe.encode_documents(odd, model)
    assert sorted(((r.doc_id, bytes(r.ids)) for r in encoded.collect()), key=repr) == expected
    assert sorted(map(tuple, byte_bpe.decode_documents(encoded, model).collect()), key=repr) == sorted(((i, t or "") for i, t in ODD), key=repr)


def test_texts_are_split_at_the_same_places_by_both_engines():
    pattern = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
    split, r = byte_bpe.splitter(byte_bpe.SPLIT_PATTERN), random.Random(4)
    for last in (0xFFFF, 0x10FFFF):
        every = [chr(i) for i in range(last + 1) if not 0xD800 <= i < 0xE000]
        r.shuffle(every)
        text = "".join(c + r.choice(["", "", " ", "  ", "a", "'s", "'ve", "'", "\n", "1", "\x1c"]) for c in every)
        assert split(text) == pattern.findall(text)


def test_ids_do_not_depend_on_what_is_remembered(monkeypatch):
    model = byte_bpe.load_model(jobs.rank_file())
    texts = [t or "" for _, t in ODD] + ["a bb ccc dddd", "dddd ccc bb a", "\n\n a\n"]
    expected = [byte_bpe.ByteBpe(model).encode(t) for t in texts]
    for name, most in (("CACHED_PRETOKENS", 4), ("CACHED_LENGTH", 3), ("WORDS_AT_ONCE", 2)):
        monkeypatch.setattr(byte_bpe, name, most)
    coder = byte_bpe.ByteBpe(model)
    assert [coder.encode(t) for t in texts * 2] == expected * 2
    assert [coder.decode(ids).decode() for ids in expected] == texts


def test_benchmark_items_are_found_in_any_order(spark):
    r = random.Random(3)
    words = lambda n: [f"w{r.randrange(10 ** 6)}" for _ in range(n)]
    item, noise = words(40), words(400)
    docs = [(1, " ".join(noise[:50] + item + noise[50:])), (2, " ".join(noise[:20] + item[20:] + noise[20:60] + item[:20])), (3, " ".join(noise)),
            (4, " ".join(noise[:9] + item[:8])), (5, None), (6, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words")], "item_id long, text string")
    assert sorted((x.doc_id, x.item_id) for x in decontaminate.contaminated(docs, bench).collect()) == [(1, 7), (2, 7)]
    assert sorted(x.doc_id for x in decontaminate.drop_contaminated(docs, bench).collect()) == [3, 4, 5, 6]
    assert decontaminate.contaminated(docs, bench.limit(0)).count() == 0
    for kind, item_id in (("int", 7), ("string", "7")):
        named = bench.withColumn("item_id", F.col("item_id").cast(kind))
        assert {x.item_id for x in decontaminate.contaminated(docs, named).collect()} == {item_id}


def test_short_benchmark_items_and_those_without_spaces_are_found():
    items = [(1, "Capital of Peru?"), (2, "水の沸点は何度ですか。"), (3, "น้ำเดือดที่กี่องศา"), (4, ""), (5, "Lima")]
    index = decontaminate.Benchmark(items)
    found = lambda text: sorted(item for item, _, _ in index.found_in(text))
    assert found("What is the capital of Peru, he asked") == [1] and found("the capital of old Peru") == []
    assert found("次の問題：水の沸点は何度ですか？答えは百度です。") == [2] and found("ถามว่าน้ำเดือดที่กี่องศาครับ") == [3]
    assert found("lima") == [5] and found("") == []


def test_main_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>Caf&eacute; &amp; bar</h1><p>First   paragraph of the article, long enough to be read.</p><p>Second one, with a
    <a href=x>link</a> in it.</p></article><div id="comments"><p>Nice article, thank you very much for this!</p></div><script>var x = "<p>no</p>"</script>
    <footer>All rights reserved.</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (3, "v", "<p"), (4, "w", "<div>" * 3000)], "page_id long, url string, html string")
    found = {(r.page_id, r.text, r.n_chars) for r in main_text.extract(rows).collect()}
    text = "Café & bar\nFirst paragraph of the article, long enough to be read.\nSecond one, with a link in it."
    assert found == {(1, text, len(text)), (2, "", 0), (3, "", 0), (4, "", 0)}


@pytest.mark.parametrize("wrapper", ["site has-sidebar", "elementor-widget-container"])
def test_main_text_stays_in_wrappers_named_like_boilerplate(wrapper):
    text = "The river rose by two metres in the night, and by the morning most of the lower town stood under water again."
    small = '<div class="ad">Buy now!</div><div class="comments"><p>Nice, thank you!</p></div>'
    for page in (f"<article><h1>Flood</h1><p>{text}</p><p>Nobody was hurt.</p>{small}</article>", f"<h1>Flood</h1><p>{text}</p><p>{text}</p>{small}"):
        found = main_text.main_text(f'<body><div class="{wrapper}"><nav><a href=/>Home</a></nav>{page}</div></body>').split("\n")
        assert text in found and not {"Home", "Buy now!", "Nice, thank you!"} & set(found)
        assert "<article>" not in page or found == ["Flood", text, "Nobody was hurt."]


FLOOD = "The river rose by two metres in the night, and by the morning most of the lower town stood under water again."


@pytest.mark.parametrize("page, expected", [
    (f"<form action=x><nav>Home</nav><div><h1>Flood</h1><p>{FLOOD}</p><p>{FLOOD}</p></div></form>", ["Flood", FLOOD, FLOOD]),
    (f"<form><nav>Home</nav><article><h1>Flood</h1><p>{FLOOD}</p></article></form>", ["Flood", FLOOD]),
    (f"<article><h1>Flood</h1><p>{FLOOD}</p></article><form><p>{FLOOD[:60]} and write to us.</p></form>", ["Flood", FLOOD]),
    (f"<article><h1>Flood</h1><p>{FLOOD}</p></article><section class=comments><article><p>Terrible. {FLOOD}</p></article></section>", ["Flood", FLOOD]),
    (f"<div class='site comments-open'><article><h1>One</h1><p>{FLOOD}</p></article><article><h1>Two</h1><p>{FLOOD}</p></article></div>", ["One", FLOOD, "Two", FLOOD]),
    (f"<article><p>{FLOOD}</p><p>It is 3 < 4 and so on, they say.</p></article><p", [FLOOD, "It is 3 < 4 and so on, they say."]),
])
def test_main_text_of_forms_comments_and_broken_pages(page, expected):
    assert main_text.main_text(f"<body>{page}").split("\n") == expected


@pytest.mark.parametrize("page", ["<a" * 50_000, "<" + "a" * 100_000, '<a "' * 25_000, "<!--" * 25_000, "<a" * 50_000 + ">", "<p " + "class " * 16_000 + ">x"])
def test_broken_pages_of_any_length_are_read_in_time(page):
    begun = time.perf_counter()
    main_text.main_text(page)
    assert time.perf_counter() - begun < 1


def test_minimum_cut_equals_all_labellings():
    r = random.Random(2)
    for _ in range(60):
        n = r.randint(1, 8)
        leans = [r.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, r.randint(0, 6)) for a in range(n) for b in range(a) if r.random() < 0.5]
        cost = lambda side: sum(max(0, v) if not s else max(0, -v) for v, s in zip(leans, side)) + sum(c for a, b, c in edges if side[a] != side[b])
        best = min(cost([m >> k & 1 for k in range(n)]) for m in range(1 << n))
        assert cost(main_text.content_side(leans, edges)) == best


@pytest.mark.parametrize("job, column", [("document_languages", "lang"), ("toxicity_scores", "toxic")])
def test_held_out_accuracy(spark, sf001, job, column):
    found = getattr(jobs, job)(spark, sf001).filter("held_out")
    truth = jobs.table(spark, sf001, "documents" if column == "lang" else "labels").filter(f"{column} is not null").select("doc_id", F.col(column).alias("truth"))
    rows = found.join(truth, "doc_id").collect()
    if column == "lang":
        rows = [r for r in rows if r.lang_pred != "und"]
        assert sum(r.lang_pred == r.truth for r in rows) >= 0.9 * len(rows) > 0
    else:
        toxic, clean = [r.score for r in rows if r.truth], [r.score for r in rows if not r.truth]
        assert sum((a > b) + (a == b) / 2 for a in toxic for b in clean) >= 0.9 * len(toxic) * len(clean) > 0


def test_classifiers_take_odd_rows(spark, odd):
    texts = [(f"the cat sat on mat number {k} and went out", "en") for k in range(30)] + [(f"die Katze saß auf der Matte {k} und ging hinaus", "de") for k in range(30)]
    learned = language.build_dictionaries(texts)
    found = {r.doc_id: r.lang_pred for r in language.identify(odd, learned).collect()}
    assert {found[1], found[2], found[3]} == {"und"} and len(found) == 7
    docs = spark.createDataFrame([(k, t, "x") for k, (t, _) in enumerate(texts)] + [(None, "a", "x"), (99, None, "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(60)] + [(None, 1), (99, 1), (5, None)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.score_texts(odd, toxicity.learn(docs, labels)).collect()]
    assert toxicity.learn(docs.limit(0), labels).scale == 0
    assert len(scores) == len(ODD) and all(0 <= x <= 1 for x in scores)
