"""The corpus operators on small rows; all texts, pages and keys here are made up for the tests."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from rivulet.llm.decontamination import benchmark_hits, remove_contaminated
from rivulet.llm.extraction import extract_main_text, main_text
from rivulet.llm.language import identify_languages, learn_languages, least_score
from rivulet.llm.licenses import scan_licenses
from rivulet.llm.neardup import keep_one_per_class, near_duplicate_classes
from rivulet.llm.packing import pack_documents, sum_of_squares_bins
from rivulet.llm.secret_scan import redact_secrets, scan_secrets, train_random_model
from rivulet.llm.sharding import shard_by_bytes
from rivulet.llm.topk import integer_vectors, top_k
from rivulet.llm.warc import inflate, mark_revisits, normalise_archives, read_archives, write_archives

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def docs(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def test_main_text_leaves_out_what_stands_beside_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body class='has-sidebar'><nav><a>Home</a></nav>"
        "<div class='ad-box'>Buy now, today.</div><article><h1>Head</h1><p>One &amp; <b>tw</b>o,\n three.<p>Four.<div class='comments'>Nice, really.</div>"
        "</article><footer>Imprint, 2020.</footer></body></html>"
    )
    assert main_text(page) == "Head One & two, three. Four."
    plain = "<body><div id=menu>A, b, c.</div><h2>Head</h2><p>A long text, with marks; many of them, in fact.</p><p>Another, much the same.</p></body>"
    assert main_text(plain) == "Head A long text, with marks; many of them, in fact. Another, much the same."
    pages = spark.createDataFrame([(1, None, None, 5), (2, "u", "", 5), (3, "u", "<<p", 5)], "page_id long, url string, html string, text int")
    assert [(r.page_id, r.n_chars) for r in extract_main_text(pages).collect()][:2] == [(1, 0), (2, 0)]


def test_main_text_within_wrappers_named_like_side_blocks():
    story = "<p>A long text, with marks; many of them, in fact.</p><p>Another, much the same.</p>"
    want = "A long text, with marks; many of them, in fact. Another, much the same."
    for start, end in [("<div class='layout with-sidebar'>", "</div>"), ("<div class='post-content share-enabled'>", "</div>"), ("<form>", "</form>")]:
        assert main_text(f"<body>{start}{story}{end}<footer>Imprint</footer></body>") == want
        assert main_text(f"<body><article>{start}{story}{end}</article></body>") == want
        assert main_text(f"<body>{start}<article>{story}</article><div class=sidebar>Buy, now.</div>{end}</body>") == want
    comments = "<div id=comments><article class=comment-body><p>Nice, really; a very long remark, longer than all of the text.</p></article></div>"
    assert main_text(f"<body><article>{story}</article>{comments * 3}</body>") == want
    assert main_text(f"<body><main><article>{story}</article><div id=comments>{comments * 3}</div></main></body>") == want


def test_main_text_beside_cards_marked_as_articles():
    story = "A long text, with marks; many of them, in fact, and more than any card has. Another sentence follows, much the same."
    cards = "<section><article><p>Read this, too.</p></article><article><p>And this, now.</p></article></section>"
    assert story in main_text(f"<body><div><div>{story}</div><div>{story}</div></div>{cards}</body>")


def test_top_k_equals_scoring_everything(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6).astype(np.float32)]) for i in range(300)] + [(300, None), (301, [1.0, None]), (302, [float("nan")])]
    rows += [(303 + i, rows[7][1]) for i in range(5)]
    table = spark.createDataFrame(rows, "vec_id long, v array<float>")
    got = top_k(integer_vectors(table, "vec_id", "v"), F.col("vec_id") % 50 == 0, k=5, per_part=64, per_query_part=3).collect()
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows if i not in (300, 301, 302)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == want
    assert top_k(integer_vectors(table.limit(0), "vec_id", "v"), F.lit(True)).count() == 0


def test_top_k_with_repeated_missing_and_very_large_ids(spark):
    rows = [(50, [1.0, 2.0])] * 2 + [(2**53 + 1, [3.0, 1.0])] * 6 + [(None, [9.0, 9.0]), (7, [1.0, 1.0]), (7, [0.0, 5.0])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>"), "vec_id", "v")
    got = top_k(vectors, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == [(50, 1, 2**53 + 1, 5 * 65536), (50, 2, 7, 3 * 65536)]


def test_top_k_brings_no_queries_to_the_driver(spark):
    table = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("float")).alias("v"))
    found = top_k(integer_vectors(table, "vec_id", "v"), F.col("vec_id") % 50 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_languages_of_unseen_texts(spark):
    letters = {"aa": "abcdeilmn", "bb": "orstuvwäö"}
    make = lambda lang, seed: " ".join("".join(np.random.default_rng(seed * 100 + i).choice(list(letters[lang]), 5)) for i in range(40))
    labelled = spark.createDataFrame([(make(lang, s), lang) for lang in letters for s in range(10)] + [(None, "aa"), ("abc", None)], "text string, lang string")
    learned = learn_languages(labelled)
    asked = spark.createDataFrame([(make("aa", 50), "aa", 1), (make("bb", 51), "bb", 1), (None, "und", 1), ("12 !", "und", 1)], "text string, want string, score int")
    for row in identify_languages(asked, learned).collect():
        assert row.lang_pred == row.want and 0 <= row.score <= 1
    assert identify_languages(asked, {}).where("lang_pred != 'und'").count() == 0


def test_least_score_counts_every_labelled_text(spark):
    scored = spark.range(50_000).selectExpr("'aa' AS lang", "'aa' AS lang_pred", "id / 50000 AS score")
    others = spark.sql("SELECT CAST(NULL AS string) AS lang, 'aa' AS lang_pred, 0D AS score UNION ALL SELECT 'aa', 'und', 0D")
    assert least_score(scored.union(others)) == 49 / 50_000


def test_documents_of_unknown_languages_go_only_if_some_are_known(spark):
    make = lambda letters, seed: " ".join("".join(np.random.default_rng(seed * 100 + i).choice(list(letters), 5)) for i in range(40))
    rows = [(i, make("abcdeilmn", i), "aa") for i in range(20)] + [(20, make("abcdeilmn", 20), None), (21, make("жзийклмнп", 21), None), (22, "12 !", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_known_languages(spark, table, "").collect()} >= set(range(20))
    assert {r.doc_id for r in keep_known_languages(spark, table, "").collect()}.isdisjoint({21, 22})
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in keep_known_languages(spark, unlabelled, "").collect()} == set(range(22))


def test_packing_keeps_every_token_once(spark, vocabulary):
    texts = [words(i, 5 + 97 * i % 400) for i in range(60)] + [None, "", words(99, 9000)]
    rows = pack_documents(docs(spark, texts), vocabulary, capacity=512, per_group=20).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert sum(r.length for r in rows if r.doc_id in (60, 61)) == 2
    assert len(bins) <= 1.1 * sum(r.length for r in rows) / 512 + 1
    assert pack_documents(docs(spark, []), vocabulary).count() == 0


def test_bins_are_filled_exactly_where_sizes_allow():
    place, offset = sum_of_squares_bins(np.array([6, 4, 5, 5, 10, 3, 7]), 10)
    assert len(set(place)) == 4
    assert sorted(zip(place, offset, strict=True))[0][1] == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ä b", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", ""), (5, "x", "\r\n\r\nWARC/1.1\r\n\r\n" * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    whole = write_archives(mark_revisits(pages), str(tmp_path / "whole"))
    whole = spark.createDataFrame(whole.collect())
    indexed = spark.createDataFrame(normalise_archives(whole, str(tmp_path / "indexed")).collect())
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in read_archives(indexed).collect()}
    assert got == {1: (4, "revisit", 2), 2: (4, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (800, "response", None)}
    cut = tmp_path / "cut.gz"
    cut.write_bytes(open(whole.first().path, "rb").read()[:-30])
    with open(cut, "rb") as file, pytest.raises(EOFError):
        list(inflate(file))


def test_archived_pages_without_an_id(spark, tmp_path):
    rows = [(None, "http://a", "same"), (2, None, "same"), (None, "u", "other"), (None, "u", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    whole = spark.createDataFrame(write_archives(mark_revisits(pages), str(tmp_path / "whole")).collect())
    indexed = spark.createDataFrame(normalise_archives(whole, str(tmp_path / "indexed")).collect())
    got = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in read_archives(indexed).collect())
    assert got == {(None, 4, "revisit", 2): 1, (2, 4, "response", None): 1, (None, 5, "response", None): 2}


def test_near_duplicates_equal_comparing_all_pairs(spark):
    base = words(5, 120).split()
    texts = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 120, 4)] + [" ".join(base)] * 5
    texts += [words(s, 80) for s in range(20)] + ["", "", None, None, "Two words", "two WORDS!", "a a a a a a a a a a", "a a a a a a a a a"]
    bags = []
    for t in texts:
        w = re.findall("[a-z0-9]+", (t or "").lower())
        bags.append(Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else None)
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            same = texts[i] is not None and texts[i] == texts[j]
            alike = bags[i] and bags[j] and (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total()
            if same or alike:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    table = docs(spark, texts)
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(table).collect()} == dict(enumerate(label))
    assert {r.doc_id for r in keep_one_per_class(table).collect()} == set(label)
    assert near_duplicate_classes(docs(spark, [])).count() == 0


def test_near_copies_among_pages_of_one_template(spark):
    """Ten places of 400 words differ from page to page, so pages overlap by 0.78; the two of a pair share two places and overlap by 0.82."""
    base, texts = words(6, 400).split(), []
    for page in range(240):
        filled = list(base)
        for place in range(10):
            filled[20 + 40 * place] = f"pair{page // 2}x{place}" if place < 2 else f"page{page}x{place}"
        texts.append(" ".join(filled))
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs(spark, texts)).collect()}
    assert got == {page: page // 2 * 2 for page in range(240)}


def test_license_places_and_labels(spark):
    texts = ["Under the GNU  General-Public License. MIT license; mit LICENSE", "gnu general license", None, "", "CC BY-NC 4.0"]
    got = scan_licenses(docs(spark, texts)).orderBy("doc_id").collect()
    assert [[tuple(p) for p in r.base_places] for r in got] == [[(2, "gpl"), (6, "mit"), (8, "mit")], [], [], [], [(0, "cc-by")]]
    assert got[4].labels == ["cc-by", "cc-by-nc"] and got[2].n_words == 0
    assert all(0 <= r.score <= 1 for r in got)


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    texts = [words(i, 20 + i % 60) for i in range(800)] + [words(3, 40)] * 400 + [None, ""]
    rows = shard_by_bytes(docs(spark, texts), 8).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts) and set(sizes) == set(range(8))
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_by_bytes(docs(spark, [])).count() == 0


def test_secrets_are_found_and_hidden(spark):
    rng = np.random.default_rng(4)
    key = lambda n: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), n))
    names = ["internal_server_configuration", "document", "language", "national", "conference", "interesting", "constant"]
    model = train_random_model(spark.createDataFrame([(key(30), True) for _ in range(200)] + [(w, False) for w in names * 30], "word string, is_random boolean"))
    loose = key(18) + "7a" + key(16)
    texts = [f"é Token = 'abcdefgh' and {loose}.", "password: short", "AKIA" + "A" * 12, "f" * 32, "international_conference_7", None, ""]
    table = docs(spark, texts)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(table, model).collect()}
    at = texts[0].index(loose)
    assert got == {0: [(2, 0, 19), (at, 3, at + len(loose))], 1: [], 2: [(0, 1, 16)], 3: [(0, 2, 32)], 4: [], 5: [], 6: []}
    clean = {r.doc_id: (r.text, r.n_chars) for r in redact_secrets(table, model).collect()}
    assert clean[0][0] == "é [SECRET]' and [SECRET]." and clean[0][1] == len(clean[0][0])
    assert clean[1][0] == texts[1] and clean[5][0] is None


def test_slugs_and_paths_are_no_secrets_but_short_keys_are(spark):
    """The keys are made up for the test."""
    rng = np.random.default_rng(8)
    key = lambda n: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), n))
    text = """how to build a house with a picture of the user profile, get more from content uploads and vaccination centre
        covid information version number identity common country another internal server language national conference"""
    strings = [(key(30), True) for _ in range(300)] + [(w, False) for w in text.split() * 30]
    model = train_random_model(spark.createDataFrame(strings, "word string, is_random boolean"))
    clean = ["com/2024/01/15/how-to-build-a-house", "wp-content/uploads/2019/05/picture", "get_user_profile_by_id_v2", "covid-19-vaccination-centre"]
    clean += ["2024-01-15T10", "version2"]
    keys = ["x7Kq9ZpR2vLw4T", "Q8z5Xk2Wj9Vb"]
    found = {r.text for r in scan_secrets(docs(spark, clean + keys), model).where(F.size("spans") > 0).collect()}
    assert found == set(keys)


def test_places_of_many_secrets_in_one_text(spark):
    """More keys, made up for the test, than one block of matches holds, among many long words."""
    rng = np.random.default_rng(9)
    parts = [f"{rng.integers(16**14, 16**15):015x}0" * 2 if i % 40 == 7 else "internationalisation" for i in range(60_000)]
    text = "é" + " ".join(parts)
    model = train_random_model(spark.createDataFrame([("x7Kq9ZpR2vLw4T", True), ("internationalisation", False)], "word string, is_random boolean"))
    got = scan_secrets(docs(spark, [text]), model).first().spans
    assert [(s.start, s.end) for s in got] == [m.span() for m in re.finditer("[0-9a-f]{32,}", text)] and len(got) == 1500
    assert redact_secrets(docs(spark, [text]), model).first().text == re.sub("[0-9a-f]{32,}", "[SECRET]", text)


def test_benchmark_windows_in_documents(spark):
    item = words(1, 12)
    texts = [f"x {item} y", " ".join(item.split()[:9]), item.upper().replace(" ", ", "), None, "", "only three words here"]
    bench = spark.createDataFrame([(7, item), (8, "three words"), (9, ""), (10, None)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in benchmark_hits(docs(spark, texts), bench).collect()}
    assert got == {0: (14, 12, ["7"]), 1: (9, 0, []), 2: (12, 12, ["7"]), 3: (0, 0, []), 4: (0, 0, []), 5: (4, 2, ["8"])}
    assert {r.doc_id for r in remove_contaminated(docs(spark, texts), bench).collect()} == {1, 3, 4}
    assert benchmark_hits(docs(spark, texts), bench.limit(0)).where("n_hit > 0").count() == 0


def test_rows_with_null_and_shared_ids_are_judged_by_their_texts(spark):
    clean, other, item = words(1, 30), words(2, 30), words(3, 12)
    rows = [(None, clean), (None, other), (None, None), (1, words(4, 30)), (1, words(5, 30)), (2, words(6, 30)), (None, words(6, 30))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, keep_one_per_class(table).collect())) == Counter(rows[:-1])
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    leaked = spark.createDataFrame([(None, f"x {item}"), (1, item), *rows], "doc_id long, text string")
    assert Counter(map(tuple, remove_contaminated(leaked, bench).collect())) == Counter(rows)
