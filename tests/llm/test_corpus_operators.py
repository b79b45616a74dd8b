"""Corpus operators against brute-force versions, exact round trips and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import encode_documents, keep_known_languages
from tillwise.llm.byte_pair import decode_tokens, encode_texts
from tillwise.llm.components import connected_components
from tillwise.llm.decontamination import benchmark_hits
from tillwise.llm.fingerprints import fingerprint, likeness
from tillwise.llm.language_id import identify_languages, train_language_model
from tillwise.llm.licenses import TEXTS, license_templates, scan_licenses
from tillwise.llm.line_dedup import drop_repeated_lines
from tillwise.llm.near_duplicates import near_duplicate_groups
from tillwise.llm.page_text import main_text
from tillwise.llm.quality import grade_documents, train_quality_model
from tillwise.llm.storage import WorkFolder
from tillwise.llm.token_files import read_token_files, write_token_files
from tillwise.session import new_work_dir

SYLLABLES = "an be co du el fi go hu in jo ka li mo nu".split()
ODD_TEXTS = [None, "", " \n\t ", "a", "Two words", "x" * 200_000, "é́ 日本語 😀", "<|endoftext|> and more",
             "\x00\x1c\x85 control", "same text here again", "same text here again"]
DOCUMENTS = "doc_id long, text string"


def words(rng, n):
    return ["".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a row without an id, a repeated row, and extra columns named like results."""
    rows = [*enumerate(ODD_TEXTS), (None, "no id at all, but a long enough line"), (4, "Two words")]
    return spark.createDataFrame(rows, DOCUMENTS).withColumns(
        {c: F.lit("clash") for c in ("n_dropped", "component_id", "score", "size", "node", "row", "host")})


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def near_copies():
    """Texts with edited copies, chains of edits and exact copies."""
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(12):
        base = words(rng, int(rng.integers(8, 60)))
        for _ in range(8):
            if rng.random() < 0.3:
                base = list(base)  # later copies start from this one
            copy = list(base)
            for _ in range(int(rng.integers(0, 4))):
                copy[rng.integers(len(copy))] = words(rng, 1)[0]
            texts.append(" ".join(copy))
            if rng.random() < 0.3:
                base = copy
    return list(enumerate(texts))


def expected_groups(docs, width):
    sets = {}
    for i, text in docs:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i, _ in docs}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 10 * common >= 8 * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, near_copies, width):
    rows = near_duplicate_groups(spark.createDataFrame(near_copies, DOCUMENTS), words=width).collect()
    expected = expected_groups(near_copies, width)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.kept == (r.doc_id == expected[r.doc_id]) for r in rows)


def test_near_duplicates_of_odd_rows(odd, empty):
    rows = near_duplicate_groups(odd).collect()
    assert len(rows) == odd.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[None].component_id is None and by_id[None].kept
    assert by_id[0].n_shingles == by_id[2].n_shingles == 0 and by_id[0].component_id == 0 and by_id[2].component_id == 2
    assert by_id[10].component_id == 9 and not by_id[10].kept
    assert near_duplicate_groups(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), WorkFolder(spark, "test"), "edges")
    groups = {r.node: r.component for r in found.collect()}
    assert groups == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_repeated_lines_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    pool = [" ".join(words(rng, 4)) for _ in range(30)] + ["short", "", "  Padded line of text\t", "padded LINE of text"]
    docs = [(i, "\n".join(rng.choice(pool, rng.integers(1, 9)))) for i in range(60)]
    key = lambda line: line.strip("\t\n\x0b\x0c\r ").lower()
    holders = defaultdict(set)
    for i, text in docs:
        for line in text.split("\n"):
            holders[key(line)].add(i)
    for row in drop_repeated_lines(spark.createDataFrame(docs, DOCUMENTS)).collect():
        lines = docs[row.doc_id][1].split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))


def test_repeated_lines_of_odd_rows(odd, empty):
    rows = drop_repeated_lines(odd, carry=["score"]).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == odd.count() and by_id[None].text.startswith("no id") and by_id[0].text == ""
    assert by_id[9].n_dropped == 0 and by_id[10].n_dropped == 1 and by_id[10].text == "" and by_id[9].row.score == "clash"
    assert drop_repeated_lines(empty).count() == 0


def test_benchmark_hits_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    items = [(str(i), " ".join(words(rng, n))) for i, n in enumerate((30, 12, 10, 3, 1))] + [("none", None), (None, "zz yy xx")]
    docs = []
    for i in range(60):
        text = words(rng, 40)
        item = (items[i % 5][1]).split()
        start = int(rng.integers(0, max(1, len(item) - 12)))
        text[20:20] = item[start:start + int(rng.integers(5, 20))]
        docs.append((i, ", ".join(text).title() if i % 2 else " ".join(text)))
    docs += [(60, None), (61, ""), (62, "ZZ-yy xx")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item_id, text in items:
        w = word.findall((text or "").lower())
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item_id)
    found = benchmark_hits(spark.createDataFrame(docs, DOCUMENTS), spark.createDataFrame(items, "item_id string, text string"))
    for row in found.collect():
        w = word.findall((docs[row.doc_id][1] or "").lower())
        hit, owners = set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    owners |= windows[tuple(w[i:i + size])]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(w), len(hit), sorted(owners - {None}))


def test_benchmark_hits_without_items_or_documents(spark, odd, empty):
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert {r.n_hit for r in benchmark_hits(odd, nothing).collect()} == {0}
    assert benchmark_hits(empty, nothing).count() == 0


def test_byte_pair_tokens_equal_the_tokenizers_library(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for row, text in zip(decode_tokens(encode_texts(odd, path), path).collect(), [r.text for r in odd.collect()]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.text == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_texts(empty, path).count() == 0


def test_token_files_round_trip(spark, odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = odd.where("doc_id is not null")
    folder = new_work_dir(spark, "test-tokens")
    write_token_files(docs.repartition(5), folder, path, end_id=1)
    start = 0
    for row, doc in zip(read_token_files(spark, folder).orderBy("start").collect(), sorted(docs.collect(), key=lambda r: r.doc_id)):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        start += len(ids)
    folder = new_work_dir(spark, "test-tokens")
    write_token_files(empty, folder, path, end_id=1)
    assert read_token_files(spark, folder).count() == 0


def labelled_texts(n=80):
    """Two invented languages with different letters."""
    rng = np.random.default_rng(11)
    sound = {"aa": "ka lo mi tu ra".split(), "bb": "scht wurg pfen ölb zwax".split()}
    return [(i, " ".join("".join(rng.choice(sound[lang], 2)) for _ in range(20)), lang)
            for i, lang in enumerate(["aa", "bb"] * (n // 2))]


def test_languages_of_held_out_and_odd_texts(spark, odd, empty):
    rows = spark.createDataFrame(labelled_texts(), "doc_id long, text string, lang string")
    model = train_language_model(rows.where("doc_id < 60"))
    found = {r.doc_id: r for r in identify_languages(rows.where("doc_id >= 60"), model).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in labelled_texts() if i >= 60)
    strange = {r.doc_id: r for r in identify_languages(odd, model).collect()}
    assert [strange[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and strange[3].lang_pred in ("aa", "bb")
    unlearned = train_language_model(rows.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in identify_languages(rows, unlearned).collect()} == {"und"}
    assert identify_languages(empty, model).count() == 0


def test_every_language_is_learned(spark):
    rows = [(f"wort{i} " * 5, f"l{i}") for i in range(260) for _ in range(2)]
    assert len(train_language_model(spark.createDataFrame(rows, "text string, lang string")).languages) == 260


def test_language_stage_of_the_pipeline(spark):
    rng = np.random.default_rng(37)
    known = labelled_texts(200)
    strange = [(1000 + i, " ".join("".join(rng.choice("γα δε ζη θω ξυ".split(), 2)) for _ in range(20)), None) for i in range(20)]
    docs = spark.createDataFrame([*known, *strange, (2000, "12 34", None), (2001, None, None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in keep_known_languages(spark, docs, "").collect()}
    assert kept == {i for i, _, _ in known}
    raw = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in keep_known_languages(spark, raw, "").collect()} == {i for i, _, _ in [*known, *strange]}


def test_quality_learns_the_words_of_a_rare_grade(spark):
    """One text in 100 is rude, in one of four ways."""
    rng = np.random.default_rng(41)
    rows = [(i, " ".join([*words(rng, 30), f"rude{'abcd'[i // 100 % 4]}xyz" if i % 100 == 0 else ""]), 1 if i % 100 == 0 else 2 * (i % 10 > 0))
            for i in range(8000)]
    rows = [(i, text + " ####" * (grade == 0), grade) for i, text, grade in rows]
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = train_quality_model(rated, sample=900)
    graded = grade_documents(rated, model).join(rated, "doc_id").collect()
    kept = {g: np.mean([r.tail_probability >= model.limit for r in graded if r.grade == g]) for g in range(3)}
    assert kept[2] > 0.9 and kept[1] < 0.1 and kept[0] < 0.1


def test_quality_grades_follow_ratings(spark, odd, empty):
    rng = np.random.default_rng(13)
    mark = {0: "####", 1: "rudeness", 2: ""}
    rows = [(i, " ".join([*words(rng, 30), mark[i % 3]]), i % 3) for i in range(600)]
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = train_quality_model(rated.where("doc_id < 450"))
    held = grade_documents(rated.where("doc_id >= 450"), model).join(rated, "doc_id").collect()
    assert np.mean([(r.tail_probability >= 0.5) == (r.grade == 2) for r in held]) > 0.95
    assert np.mean([round(r.expected_grade) == r.grade for r in held]) > 0.9
    assert grade_documents(odd, model).count() == odd.count()
    unrated = train_quality_model(rated.where("grade > 5"))
    assert {r.tail_probability for r in grade_documents(rated, unrated).collect()} == {0.5}
    assert grade_documents(empty, model).count() == 0


def test_fingerprints(spark, odd):
    rng = np.random.default_rng(17)
    text = " ".join(words(rng, 300))
    other = " ".join(words(rng, 300))
    row = (spark.createDataFrame([(text, text[:-200] + other[:200], other)], "a string, b string, c string")
           .select(*(fingerprint(c).alias(c) for c in "abc"))
           .select(likeness("a", "a").alias("same"), likeness("a", "b").alias("edited"), likeness("a", "c").alias("other")).first())
    assert row.same == 1 and row.edited > row.other + 0.2
    marks = {r.doc_id: r.f for r in odd.select("doc_id", fingerprint("text").alias("f")).collect()}
    assert marks[0] == marks[1] and marks[9] == marks[10] and len(set(map(len, marks.values()))) == 1


def test_fingerprints_of_short_texts_differ(spark):
    texts = ["a cat", "a dog", "eighteen letters a", "eighteen letters b"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprint("text").alias("f")).collect()
    assert len({r.f for r in rows}) == len(texts)


def test_page_text_of_named_and_unnamed_frames(spark):
    rng = np.random.default_rng(19)
    pages, expected = [], {}
    for i in range(60):
        body = " ".join(words(rng, 25))
        frame = "<div class='slogan'>Always the same slogan</div>"
        pages.append((i, f"http://site.example/{i}", f"<html><body>{frame}<div class='story'><p>{body}<p>Tea &amp; cake</div>"
                      "<nav>menu</nav><div id='comments'>first!</div></body></html>"))
        expected[i] = f"{body} Tea & cake"
    pages += [(100, None, None), (101, "not a url", ""), (102, "//other.example", "<article>A<br>b<i>c</i>  d<footer>e</footer></article>f")]
    expected |= {100: "", 101: "", 102: "A bc d"}
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    assert {r.page_id: r.text for r in main_text(table).collect()} == expected
    assert main_text(table.limit(0)).count() == 0


def page_texts(spark, pages):
    rows = [(i, f"http://{host}/{i}", f"<html><body>{html}</body></html>") for i, (host, html) in enumerate(pages)]
    return [r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_page_text_of_one_article_under_many_addresses(spark):
    rng = np.random.default_rng(29)
    articles = [" ".join(words(rng, 60)) for _ in range(4)]
    pages, expected = [], []
    cases = [("a.example", "article", articles[:3] * 8 + articles[3:4]), ("b.example", "div", articles[:3] * 8 + articles[3:4]),
             ("c.example", "div", articles[:1] * 24)]
    for host, tag, article in [(h, t, a) for h, t, given in cases for a in given]:
        pages.append((host, f"<div class='visit'>Visit {len(pages)}</div><{tag} class='story'><p>{article}</p></{tag}>"))
        expected.append(article)
    found = page_texts(spark, pages)
    assert all(text.endswith(article) for text, article in zip(found, expected))


def test_page_text_of_small_hosts_and_pages_of_frame_only(spark):
    rng = np.random.default_rng(31)
    articles = [" ".join(words(rng, 40)) for _ in range(3)]
    slogan = "<div class='slogan'>Always the same slogan</div>"
    pages = [("small.example", f"{slogan}<div class='story'><p>{a}</p></div>") for a in articles] + [("small.example", slogan)]
    assert page_texts(spark, pages) == [*articles, "Always the same slogan"]


def test_page_text_of_loosely_written_pages(spark):
    """Made-up pages: no end of the head, a form around all, a menu that is never closed, comments and adverts by name."""
    story = "The story of the day, told at some length"
    rows = [(i, f"http://{i}.example/", html) for i, html in enumerate([
        f"<head><title>Title</title><body><article>{story}</article>",
        f"<head><title>Title</title><div>{story}</div>",
        f"<form id=all><input name=q><p>{story}</p></form>",
        f"<form><nav>Menu</nav><main>{story}</main></form>",
        f"<nav><a>Home</a><article>{story}</article><footer>Imprint</footer>",
        f"<article>{story}<div class='reader-comments'>I like it</div><div class='advert-top'>Buy</div></article>",
        f"<div>{story}</div><div class='reader-comments'>I like it</div><form>Search <input></form><footer>Imprint"])]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [story] * len(rows)


def test_page_text_of_wrappers_named_like_frames(spark):
    story = "<article><p>The story</p></article>"
    pages = [(f"{i}.example", html) for i, html in enumerate([
        *(f"<div class='{name}'>{story}</div>" for name in ("layout with-sidebar", "site-content has-sidebar", "post has-comments", "sidebar", "widget")),
        "<div class='post has-comments'><p>The story</p></div><div class='site-footer'>Imprint</div>",
        f"{story}<div id='comments' class='comments-area'><article>First!</article></div>",
        f"<main><div class='widget'>{story}</div></main>"])]
    assert page_texts(spark, pages) == ["The story"] * len(pages)


def test_licences_of_notices_and_directories(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.py", "print()"), ("a/b/d.py", None),
             ("a/e.py", "x = 1\n  Licensed under the Apache License, Version 2.0.\n"), ("a/f/COPYING", "Licensed under CC BY-NC 4.0."),
             ("a/f/g/h.py", "code"), ("i.py", "a licence is mentioned here but none is given"), (None, "text"), ("a/b/c.py", "print()")]
    found = {r.path: (r.license, r.origin) for r in scan_licenses(
        spark.createDataFrame(files, "path string, text string").withColumn("license", F.lit("clash")), license_templates(spark)).collect()}
    assert found == {"a/LICENSE": ("MIT", "own"), "a/b/c.py": ("MIT", "directory"), "a/b/d.py": ("MIT", "directory"),
                     "a/e.py": ("Apache-2.0", "own"), "a/f/COPYING": ("CC-BY-NC-4.0", "own"),
                     "a/f/g/h.py": ("CC-BY-NC-4.0", "directory"), "i.py": (None, "none")}


def test_licences_of_full_texts_and_headers(spark):
    """Licence files as projects have them, and file headers over several lines."""
    texts = {path.stem: path.read_text() for path in TEXTS.glob("*.txt")}
    files = [(f"{name}/LICENSE", "Copyright (c) 2020 A. Person\n\n" + text) for name, text in texts.items()]
    files += [(f"{name}/src/a.py", "x = 1") for name in texts]
    expected = {path: path.split("/")[0] for path, _ in files}
    gnu = ("{0} tool.c - sorts things\n{0}\n{0} Copyright (C) 2020 A. Person\n{0}\n"
           "{0} This program is free software: you can redistribute it and/or modify\n{0} it under the terms of the GNU {1}General Public License as published by\n"
           "{0} the Free Software Foundation, either version {2} of the License, or\n{0} (at your option) any later version.\n{0}\n"
           "{0} This program is distributed in the hope that it will be useful,\n{0} but WITHOUT ANY WARRANTY; without even the implied warranty of\n"
           "{0} MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n{0} GNU {1}General Public License for more details.\n{0}\n"
           "{0} You should have received a copy of the GNU {1}General Public License\n{0} along with this program.  If not, see <http://www.gnu.org/licenses/>.\n")
    for i, (kind, version, name) in enumerate([("", "2", "GPL-2.0"), ("", "3", "GPL-3.0"), ("Lesser ", "2.1", "LGPL-2.1"), ("Lesser ", "3", "LGPL-3.0")]):
        files += [(f"{i}.py", "#!/usr/bin/python\n" + gnu.format("#", kind, version) + "import os\n"),
                  (f"{i}.c", "/*\n" + gnu.format(" *", kind, version) + " */\nint main() {}\n")]
        expected |= {f"{i}.py": name, f"{i}.c": name}
    found = scan_licenses(spark.createDataFrame(files, "path string, text string"), license_templates(spark)).collect()
    assert {r.path: r.license for r in found} == expected


def test_digests_are_those_of_whole_texts(spark):
    """The round trip gives back every byte of a long text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = " ".join(words(np.random.default_rng(23), 50_000))
    row = decode_tokens(encode_texts(spark.createDataFrame([(1, text)], DOCUMENTS), path), path).select(F.sha2("text", 256)).first()
    assert row[0] == hashlib.sha256(text.encode()).hexdigest()


def test_encoding_stage_runs_one_python_step_at_a_time(spark, odd):
    encoded = encode_documents(spark, odd, "")
    assert encoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert sorted(r.text for r in encoded.collect()) == sorted(r.text or "" for r in odd.collect())
