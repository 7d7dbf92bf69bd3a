"""The training-data operators against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from impactlog.llm import (
    bpe,
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    license_scan,
    quality,
    queries,
    repeated_passages,
    toxicity,
    vector_search,
)

SCHEMA = "doc_id long, text string, lang string, score int"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: nulls, empties, copies, near copies, a group with a shared passage, one very long text."""
    rng = random.Random(7)
    out: dict[int, str | None] = {1: None, 2: "", 3: " \n ", 4: "one two", 5: "ONE two", 6: "one two three four five"}
    base = _words(rng, 120).split(" ")
    for i in range(10, 40):
        copy = base.copy()
        for _ in range(i % 7):
            copy[rng.randrange(len(copy))] = _words(rng, 1)
        out[i] = " ".join(copy)
    passage = _words(rng, 90)
    for i in range(40, 60):
        out[i] = f"{_words(rng, rng.randint(5, 80))} {passage} {_words(rng, rng.randint(0, 80))}"
    out[60] = _words(rng, 30_000)
    out[61] = "é" * 500 + "a b " * 300
    out[62] = out[60][:3000]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, 0) for i, t in texts.items()], SCHEMA)


def test_near_duplicate_components_equal_brute_force(docs, texts):
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().translate(lower).split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_document_of_each_group_stays(spark, docs):
    twice = docs.unionByName(docs.where("doc_id = 60")).unionByName(spark.createDataFrame([(None, "x", None, 1)], SCHEMA))
    kept = jaccard_join.keep_one_of_each(twice)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {None, 1, 2, 4, 60} <= set(ids) and 5 not in ids


def test_repeated_passages_equal_brute_force(docs, texts):
    length, data = 100, {i: (t or "").encode() for i, t in texts.items()}
    seen = collections.Counter(t[k : k + length] for t in data.values() for k in range(len(t) - length + 1))
    for row in repeated_passages.remove_repeats(docs, length).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = True
        opens = gone & ~np.concatenate(([False], gone[:-1]))[: len(gone)]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), gone.sum(), opens.sum())
        assert bytes(row.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
    cut = repeated_passages.strip_repeats(docs, length)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert cut.where("doc_id = 1").first().text is None


def test_repeated_passages_do_not_depend_on_how_kinds_are_found(docs, monkeypatch):
    columns = docs.columns
    clash = docs.withColumn("spans", F.lit("taken")).withColumn("open", F.lit(1))
    few = {r.doc_id: r.text for r in repeated_passages.strip_repeats(clash, 60, 12).collect()}
    for rows in (1, 40):
        monkeypatch.setattr(repeated_passages, "BROADCAST_ROWS", rows)
        assert {r.doc_id: r.text for r in repeated_passages.strip_repeats(docs, 60, 12).select(columns).collect()} == few


def test_repeated_passages_by_words_equal_brute_force(docs, texts):
    n, data = 20, {i: (t or "").encode() for i, t in texts.items()}
    spans = {i: [m.span() for m in re.finditer(rb"[^\t-\r ]+", t)] for i, t in data.items()}
    words = {i: [data[i][a:b] for a, b in spans[i]] for i in data}
    seen = collections.Counter(tuple(w[k : k + n]) for w in words.values() for k in range(len(w) - n + 1))
    for row in repeated_passages.strip_repeats(docs, 1_000_000, n).collect():
        gone = np.zeros(len(data[row.doc_id]), bool)
        for k in range(len(words[row.doc_id]) - n + 1):
            if seen[tuple(words[row.doc_id][k : k + n])] > 1:
                gone[spans[row.doc_id][k][0] : spans[row.doc_id][k + n - 1][1]] = True
        assert (row.text or "").encode() == np.frombuffer(data[row.doc_id], np.uint8)[~gone].tobytes()


def test_tokens_equal_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.codec(bpe.read_definition(path))
    rng = random.Random(3)
    odd = ["Σας ΣΑΣ İ ß", "it's I'LL", "<|endoftext|>a", "12٣½Ⅷ", "👍🏽 日本語", "</w> a</w>", "a" * 5000]
    odd += ["".join(rng.choice("abcdenorst'!*<é中 \n1") for _ in range(rng.randint(1, 40))) for _ in range(500)]
    for text in odd:
        want = library.encode(text, add_special_tokens=False).ids
        packed = own.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == want, text
        assert own.decode(packed).decode() == library.decode(want, skip_special_tokens=False)
    for row in bpe.encode_texts(docs, bpe.read_definition(path), decode=True).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-99, 99, (700, 40)).astype(float)
    vectors[100:140] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1.0, 2.0]), (901, [3.0, -4.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = collections.defaultdict(list)
    for r in vector_search.nearest_vectors(table.where("id % 50 = 0"), table, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.id, r.score))
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        assert found[q] == [(i, scores[i]) for i in best]
    assert found[900] == [(901, -5)]


def test_nearest_vectors_meet_in_parts_of_bounded_size(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-99, 99, (3000, 20)).astype(float)
    # Larger than single precision holds, and more equal vectors than are asked for.
    vectors[2000:] *= 1e6
    vectors[500:900] = vectors[50]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>").repartition(12)
    monkeypatch.setattr(vector_search, "PART_COMPONENTS", 10_000)
    queries = table.where("id % 50 = 0")
    found = collections.defaultdict(list)
    for r in vector_search.nearest_vectors(queries, table, 3).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.id, r.score))
    for q in range(0, 3000, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:3]
        assert found[q] == [(i, scores[i]) for i in best]


def test_languages_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in queries.document_languages(spark, folder).collect() if r.held_out and truth[r.doc_id]]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found]) > 0.97


def test_languages_that_share_a_script(spark):
    # Made-up languages of thousands of Chinese characters each; half of them occur in both.
    rng = random.Random(11)
    letters = {"x": range(0x4E00, 0x5E00), "y": range(0x5600, 0x6600), "z": range(0x20000, 0x20800)}
    text = lambda lang, n: "".join(chr(rng.choice(letters[lang])) + " " * rng.randint(0, 1) for _ in range(n))
    train = spark.createDataFrame([(text(lang, 20_000), lang) for lang in letters], "text string, lang string")
    texts = [(f"{lang}{i}", text(lang, 60)) for lang in letters for i in range(5)]
    models = language_id.fit_languages(train)
    found = language_id.identify_languages(spark.createDataFrame(texts, "doc_id string, text string"), models)
    assert {r.doc_id: r.language for r in found.collect()} == {i: i[0] for i, _ in texts}


def test_language_of_odd_texts(spark):
    train = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr")], "text string, lang string")
    models = language_id.fit_languages(train)
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "and the cat"), (5, "und der hund")], "doc_id long, text string")
    got = {r.doc_id: r.language for r in language_id.identify_languages(texts, models).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de"}
    nothing = language_id.fit_languages(train.limit(0))
    assert {r.language for r in language_id.identify_languages(texts, nothing).collect()} == {"und"}


@pytest.mark.parametrize("job, label", [(queries.document_quality, "quality"), (queries.document_toxicity, "toxic")])
def test_held_out_labels(spark, data_root, job, label):
    folder = str(data_root / "sf0.1")
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = [(truth[r.doc_id], r.predicted) for r in job(spark, folder).collect() if r.held_out and truth.get(r.doc_id) is not None]
    positive = [p for t, p in found if t == 1]
    negative = [p for t, p in found if t == 0]
    assert np.mean(positive) > 0.7 and np.mean(negative) < 0.05


def test_classifiers_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(scores) == docs.count() and all(r.quality_score == pytest.approx(0.5) for r in scores)
    assert all(r.toxicity < 1e-6 for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect())


def test_license_notices(spark):
    rows = [
        (1, "some prose\nReleased under the MIT License.\nmore prose"),
        (2, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
        (3, "a licensed plumber came under the bridge"),
        (4, None),
        (5, ""),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = license_scan.scan_licenses(table, license_scan.known_notices(spark))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT"), (2, "GPL-3.0")}
    assert license_scan.scan_licenses(table, license_scan.known_notices(spark).limit(0)).count() == 0


def test_license_notices_inside_longer_lines(spark):
    line = "This project is licensed under the MIT License - see the LICENSE file for details"
    rows = [(1, line), (1, line), (2, f"Some prose. {line}. More prose.\nReleased under the MIT License."), (3, "the license of the plumber is under the mat")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = license_scan.scan_licenses(table, license_scan.known_notices(spark)).collect()
    inside = "licensed under the mit license"
    assert sorted((r.doc_id, r.passage, r.license) for r in found) == [
        (1, inside, "MIT"), (1, inside, "MIT"), (2, "Released under the MIT License.", "MIT"), (2, inside, "MIT")
    ]


def test_license_notices_in_one_very_long_line(spark):
    # Made up: a text of a megabyte without line breaks, full of scraps of notices and with some whole ones.
    scraps = [f"word{i} under the license of word{i + 1}" for i in range(25_000)]
    for at in (0, 9_000, 24_999):
        scraps[at] += " licensed under the MIT License"
    table = spark.createDataFrame([(1, " ".join(scraps))], "doc_id long, text string")
    found = license_scan.scan_licenses(table, license_scan.known_notices(spark)).collect()
    assert "licensed under the mit license" in {r.passage for r in found if r.license == "MIT"}
    assert all(len(r.passage) < 200 for r in found)


def test_benchmark_items_with_changed_slots(spark):
    # Questions made up for this test.
    item = "A farmer sells 12 apples to Anna and 12 pears to Boris, then walks 7 km home to count what is left in the barn."
    other = item.replace("12", "45").replace("Anna", "Clara").replace("7 km", "9 miles")
    mixed = item.replace("12 apples", "3 apples").replace("12 pears", "4 pears")
    rows = [(1, f"Intro words here. {item} The end."), (2, other), (3, mixed), (4, "1 2 3 4 5 6 7 8 9 10 11 12"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.kind for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 7): "verbatim", (2, 7): "changed slots"}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_variants_of_a_benchmark_item_in_one_document(spark):
    # Questions made up for this test.
    item = "A farmer sells 12 apples to Anna and 12 pears to Boris, then walks 7 km home to count what is left in the barn."
    other = item.replace("12", "45").replace("Anna", "Clara")
    mixed = item.replace("12 apples", "3 apples").replace("12 pears", "4 pears")
    longer = item.replace("then walks", "then slowly walks")
    rows = [(1, f"{other} {item} {mixed}"), (2, f"{mixed} Some words between. {other}"), (3, f"{mixed} {mixed}"), (4, f"{other} {longer}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, items).collect()}
    assert {i: r.kind for i, r in found.items()} == {1: "verbatim", 2: "changed slots", 4: "verbatim"}
    assert rows[0][1][found[1].first_byte : found[1].end_byte] == item[:-1]


def test_short_benchmark_items_and_items_of_numbers(spark):
    # Questions made up for this test.
    short, numbers = "What is 17 times 23 plus 5?", "Add 3 14 15 92 65 35 89 79 32 38 46 and 26 for Anna Bell"
    eight = "Tom has 5 red balls in his bag"
    rows = [
        (1, f"First, {short.lower()} Then rest."),
        (2, short.replace("23", "24")),
        (3, f"Sum: {numbers}."),
        (4, "Add 1 2 3 4 5 6 7 8 9 10 11 and 12 for Clara Dale"),
        (5, f"We know that {eight}, and more."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, short), (3, numbers), (5, eight), (6, "?"), (7, None)], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.kind, r.share) for r in found} == {(i, i, "verbatim", 1.0) for i in (1, 3, 5)}
    first = next(r for r in found if r.doc_id == 1)
    assert rows[0][1][first.first_byte : first.end_byte] == short.lower()[:-1]


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<div><p>Subscribe now to our daily letter</p></div><div><h1>Title {0}</h1><p>First {0} &amp; <b>bold</b> text {0}<p>Second {0}\n line</div>"
        "<div id=comments><p>nice {0}</p></div><footer>{0}</footer>"
    )
    rows = [(i, "http://a.example/x", page.format(f"w{i} " * 9 + "end")) for i in range(6)]
    rows += [(10, None, None), (11, "http://b.example", ""), (12, "http://b.example", "<article><p>Alone</p><script>x</script></article><p>out")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_extraction.extract_main_text(pages).collect()}
    word = "w2 " * 9 + "end"
    assert got[2] == f"Title {word}\nFirst {word} & bold text {word}\nSecond {word} line"
    assert (got[10], got[11], got[12]) == ("", "", "Alone")


@pytest.mark.parametrize(
    "page, text",
    [
        ("<div class='page has-sidebar'><article><p>Long story</p></article></div>", "Long story"),
        ("<div class='page has-sidebar'><p>Long story</p></div>", "Long story"),
        ("<div class='sidebar-left'><main><p>Long story</p></main></div><p>x</p>", "Long story"),
        ("<form><nav>Home</nav><article><p>Long story</p></article></form>", "Long story"),
        ("<form><nav>Home</nav><div><p>Long story</p></div></form>", "Long story"),
        ("<article><h2 id='social-history'>Past</h2><section id='related-work'><p>Others</p></section></article>", "Past\nOthers"),
        ("<article><p>Story</p><div class='ad'>Buy</div><div class='social-share'>Like</div></article>", "Story"),
        ("<div><p>Long story</p></div><div class='related'><article>More</article></div>", "Long story"),
        ("<form class='search'><input>Find</form><p>Long story</p>", "Long story"),
    ],
)
def test_wrappers_and_headings_keep_their_text(page, text):
    assert html_extraction.main_text(page) == text


def test_names_with_other_words_keep_their_text():
    assert html_extraction.main_text("<div class='post-content share-price'><p>Up again</p></div>") == "Up again"
    assert html_extraction.main_text("<div class='post-header'><h1>Title</h1></div><p class=site-footer>x</p>") == "Title"


def test_deep_pages_and_many_different_paragraphs():
    n = 10_000
    deep = "<article>" + "<div>" * n + "in <b>the</b> middle<p>below" + "</p>after" + "</div>" * n + "<p>end</p></article><nav>x</nav>"
    assert html_extraction.main_text(deep) == "in the middle\nbelow\nafter\nend"
    rows = lambda tags: "".join(f"<p><{t}>w{i}</{t}></p>" for i, t in enumerate(tags))
    one, other = rows(["b", "i", "u"] * 300), rows(["i", "i", "b", "u"] * 220)
    assert html_extraction.evidence(one, other)


def test_pages_beside_large_model_pages(spark, monkeypatch):
    rows = [(i, f"http://h{i % 3}.example/{i}", f"<div>Same line</div><div>{'own ' * 9}{i}</div>") for i in range(60)]
    pages = spark.createDataFrame([*rows, (99, None, None)], "page_id long, url string, html string")
    small = sorted(html_extraction.extract_main_text(pages).collect())
    monkeypatch.setattr(html_extraction, "BROADCAST_CHARACTERS", 0)
    assert sorted(html_extraction.extract_main_text(pages).collect()) == small
    assert {r.text for r in small if r.page_id < 99} == {f"{'own ' * 9}{i}" for i in range(60)}



def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard_join.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert bpe.encode_texts(none, bpe.read_definition()).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_extraction.extract_main_text(pages).count() == 0
