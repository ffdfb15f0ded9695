"""The text operators against brute force, exact round trips and held-out accuracy.

All texts, names and identifiers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from txnrisk.llm import (byte_bpe, exact_copies, inner_products, licences, near_copies, packing, page_text, personal_data,
                         queries, rows, toxicity, unigram_counts)

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "Ä word"), (4, "Ä word"), (5, "x" * 50_000), (6, "a b " * 20_000), (None, "lost")]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows, with extra columns named like the operators' own."""
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumns(
        {name: F.lit("clash") for name in ("digest", "set_id", "score", "bin_id", "shard", "size", "key")})


@pytest.mark.parametrize("operator", [
    exact_copies.find_copies, personal_data.find_personal_data, licences.scan_licences, near_copies.find_near_copies,
    byte_bpe.round_trip, byte_bpe.token_counts, lambda docs: toxicity.score(docs, {}),
    lambda docs: unigram_counts.count_tokens(docs, {"▁a": -1.0}),
    lambda docs: packing.pack_sequences(byte_bpe.token_counts(docs), (1 << 20,))])
def test_odd_and_missing_rows(odd, operator):
    found = Counter(row.doc_id for row in operator(odd).collect())
    assert found == Counter(doc_id for doc_id, _ in ODD)
    assert operator(odd.where("false")).count() == 0


def test_copies_keep_the_largest_id(spark):
    docs = [(i, f"text {i % 7}") for i in range(60)] + [(99, None), (98, "")]
    result = {r.doc_id: r for r in exact_copies.find_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for doc_id, text in docs:
        same = [i for i, other in docs if (other or "") == (text or "")]
        row = result[doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), doc_id == max(same))
        assert row.text_sha256 == sha256((text or "").encode()).hexdigest()


def test_perfect_hash_fills_every_slot_and_history_wins(spark):
    digests = np.frombuffer(b"".join(sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)), np.uint8).reshape(-1, 32)
    pilots, slots = exact_copies.perfect_hash(digests)
    assert sorted(slots) == list(range(3000)) and (exact_copies.slot_of(digests, pilots, 3000) == slots).all()
    old, new = (spark.createDataFrame(r, "doc_id long, text string") for r in ([(1, "a"), (2, "b")], [(7, "a"), (8, "c"), (9, "c")]))
    found = exact_copies.find_copies(new, exact_copies.copy_groups(exact_copies.text_digests(old)))
    assert {(r.doc_id, r.keep_id, r.kept) for r in found.collect()} == {(7, 1, False), (8, 9, False), (9, 9, True)}


def _near_classes(docs, words, percent):
    sets = {}
    for doc_id, text in docs:
        found = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[doc_id] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    classes = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and classes[a] != classes[b]:
                low, high = sorted((classes[a], classes[b]))
                classes = {k: low if v == high else v for k, v in classes.items()}
    return {doc_id: (len(sets[doc_id]), classes[doc_id]) for doc_id in sets}


@pytest.mark.parametrize(("words", "percent"), [(1, 80), (4, 85)])
def test_near_copies_match_all_pairs(spark, words, percent):
    chance = random.Random(words)
    bases = [[f"w{chance.randrange(40)}" for _ in range(size)] for size in (6, 9, 13, 20, 45, 90)]
    docs = []
    for doc_id in range(350):
        text = list(chance.choice(bases))
        for _ in range(chance.choice((0, 0, 1, 1, 2, 4))):
            text[chance.randrange(len(text))] = f"v{chance.randrange(25)}"
        docs.append((doc_id, " ".join(text)))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    result = near_copies.find_near_copies(frame, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == _near_classes(docs, words, percent)


def test_tokens_equal_the_tokenizer_library(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHUNK_BYTES", 8)
    monkeypatch.setattr(byte_bpe, "LEAST_BYTES", 3)
    path = byte_bpe.default_tokenizer()
    expected, encoder = Tokenizer.from_file(path), byte_bpe.encoding(byte_bpe.read_tokenizer(path))
    chance = random.Random(1)
    parts = [" ", " ", "a", "bc", "'s", "'r", "e", "\n", "é", "1", "!", "漢", "<|endoftext|>", "\x85", "🙂"]
    texts = ["".join(chance.choices(parts, k=chance.randrange(80))) for _ in range(2000)]
    for text, pieces in zip(texts, byte_bpe.pieces(pa.array(texts)), strict=True):
        ids = b"".join(byte_bpe.encode_piece(piece, encoder) for piece in pieces)
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode(text, add_special_tokens=False).ids
        assert byte_bpe.decode(ids, encoder) == text


def test_passages_shared_by_distant_documents_are_encoded_once(spark):
    chance = random.Random(3)

    def prose(words: int) -> str:
        return " ".join("".join(chance.choices("abcdeéß漢'.,", k=chance.randrange(1, 9))) for _ in range(words))

    passage = prose(3000)
    texts = [f"{prose(300)} {passage} {prose(300)}" if n % 2 else prose(500) for n in range(8)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(10)
    shared = byte_bpe.shared_chunks(docs, byte_bpe.read_tokenizer(byte_bpe.default_tokenizer()))
    assert len(shared) > 5 and all(chunk in passage.encode() for chunk in shared)
    library = Tokenizer.from_file(byte_bpe.default_tokenizer())
    found = {row.doc_id: np.frombuffer(row.ids, dtype="<u4").tolist() for row in byte_bpe.encode_texts(docs).collect()}
    assert found == {n: library.encode(text or "", add_special_tokens=False).ids for n, text in enumerate(texts)}


def test_very_long_white_space_is_encoded_whole():
    path = byte_bpe.default_tokenizer()
    expected, encoder = Tokenizer.from_file(path), byte_bpe.encoding(byte_bpe.read_tokenizer(path))
    for text in ("a" + " " * 2_000_000 + "b", "a" + " \n" * 20_000, "\n" * 30_001 + "b<|endoftext|>", " " * 30_000 + "\x1cb"):
        assert byte_bpe.encode_text(text, encoder, special=True) == expected.encode(text, add_special_tokens=False).ids


def test_unigram_counts_follow_tie_rules():
    pieces = {"a": -1.0, "b": -1.0, "ab": -2.0, "aab": -3.0, "ba": -2.0, "▁": -1.0, "▁a": -2.0, "bb": -1.5}
    expected = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], unk_id=0, byte_fallback=False))
    expected.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    counter, chance = unigram_counts.PieceCounter(pieces), random.Random(2)
    for _ in range(3000):
        text = "".join(chance.choices("abcab ", k=chance.randrange(14)))
        assert sum(counter.count(w)[0] for w in unigram_counts.words_of(text)) == len(expected.encode(text).ids)


def test_packing_places_every_token_once(spark):
    chance = random.Random(3)
    lengths = [(i, int(chance.lognormvariate(5, 1.5))) for i in range(2000)] + [(5000, 40_000), (5001, 0), (5002, None)]
    packed = packing.pack_sequences(spark.createDataFrame(lengths, "doc_id long, n_tokens long")).toPandas()
    assert packed.groupby("doc_id")["n_tokens"].sum().to_dict() == {i: n or 0 for i, n in lengths}
    bins = packed.dropna(subset=["bin_id"]).sort_values(["bin_id", "bin_offset"])
    for _, content in bins.groupby("bin_id"):
        assert (content["bin_offset"] == content["n_tokens"].cumsum() - content["n_tokens"]).all()
        total = content["n_tokens"].sum()
        assert content["capacity"].iloc[0] == min(size for size in packing.CAPACITIES if size >= total)
    capacity = bins.drop_duplicates("bin_id")["capacity"].sum()
    assert bins["n_tokens"].sum() / capacity > 0.97


def test_plain_identifiers_match_simple_patterns():
    chance = random.Random(4)
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(chance.choices("ab1@.%+- 2(9", k=chance.randrange(30)))
        expected = [(m.start(), kind, m.end()) for kind, pattern in enumerate(patterns) for m in re.finditer(pattern, text)
                    if kind == 0 or all(int(part) < 256 for part in m[0].split("."))]
        assert [tuple(s) for s in personal_data.plain_spans(text) if s.kind < 2] == sorted(expected)


@pytest.mark.parametrize(("text", "masked"), [
    ("write jane.doe (at) example (dot) com now", "write [email] now"),
    ("call plus one two two five 5 five 0 one four two", "call [phone]"),
    ("card four 111 1111 1111 1111", "card [card]"), ("4111-1111-1111-111-one", "[card]"), ("+49 30 five 123456", "[phone]"),
    ("to jаne@example.com", "to [email]"), ("jane@example.cоm.", "[email]."), ("+1 555 123 4567 one more time", "[phone] one more time"),
    ("аdmin@exаmple.com", "[email]"), ("card 4111 1111 1111 1111.", "card [card]."), ("meet at noon dot", "meet at noon dot")])
def test_disguised_identifiers_are_masked_in_place(text, masked):
    assert personal_data.mask(text) == masked


@pytest.mark.parametrize("query_bytes", [inner_products.QUERY_BYTES, 100])
def test_top_products_match_brute_force(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(inner_products, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 2)
    monkeypatch.setattr(inner_products, "VECTOR_BLOCK", 40)
    chance = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in chance.normal(size=6)]) for i in range(300)] + [(500 + i, [1.0] * 6) for i in range(60)]
    odd = [(1000, None), (1050, [None, 1.0]), (1100, [float("nan")]), (1150, [])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    result = inner_products.top_inner_products(frame, F.col("vec_id") % 50 == 0).collect()
    whole = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 256) for i, v in vectors}
    expected = {(q, rank, i, int(score)) for q in whole if q % 50 == 0 for rank, (score, i) in enumerate(
        sorted(((whole[q] @ v, i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)}
    assert len(result) == len(expected) and {tuple(r) for r in result} == expected


def test_queries_marked_by_any_column_and_repeated_ids(spark):
    rows = [(1, [2.0, 0.0], True), (1, [2.0, 0.0], None), (2, [1.0, 0.0], False), (2, [3.0, 0.0], False), (3, [0.5], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, wanted boolean")
    found = inner_products.top_inner_products(frame, F.col("wanted"), scale=2).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 8), (1, 2, 3, 4)]


def test_pages_lose_what_their_site_repeats(spark):
    pages = [(i, f"http://h.example/{i}", f"<title>t{i}</title><body><div><a>home</a></div><div><p>story {i}<p>A &amp;\n {i}</div>"
              "<div>All rights reserved</div>") for i in range(8)] + [(98, None, None), (99, "", "")]
    copies = [(i, f"http://c.example/{i}", "<title>same</title><div>one story</div>") for i in range(20, 40)]
    texts = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages + copies, "page_id long, url string, html string")).collect()}
    assert texts[3] == "story 3\nA & 3" and texts[98] == texts[99] == "" and texts[25] == "one story"


def test_notices_and_menus_go_whatever_the_title(spark):
    words = "ash birch cedar elm fir hazel larch maple oak pine".split()
    pages = [(i, f"http://n.example/{i}", f"<title>Trees</title><article><h1>{w}</h1><p>About the {w}<p>We sell no seeds</article>")
             for i, w in enumerate(words)]
    pages += [(i + 10, f"http://m.example/{i}", f"<title>Trees</title><div>Home Shop</div><div>About the {w}</div>") for i, w in enumerate(words)]
    texts = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"{w}\nAbout the {w}" for i, w in enumerate(words)} | {i + 10: f"About the {w}" for i, w in enumerate(words)}


@pytest.mark.parametrize("tag", ["article", "div"])
def test_what_recipes_share_stays(spark, tag):
    dishes = "soup stew curry pie salad bread cake sauce roast tart".split()
    pages = [(i, f"http://r.example/{i}", f"<div><a href=/>Home</a> <a href=/all>All recipes</a></div><{tag}><h1>{dish}</h1><p>A fine {dish}.</p>"
              "<h2>Ingredients</h2><ul><li>1 onion<li>" f"{i} eggs</ul><h2>Method</h2><table><tr><td>Oven<td>{150 + i}</table>"
              f"<p>Cook the {dish}.</p><p>All recipes are free to share.</p></{tag}>") for i, dish in enumerate(dishes)]
    texts = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"{dish}\nA fine {dish}.\nIngredients\n1 onion\n{i} eggs\nMethod\nOven\n{150 + i}\nCook the {dish}."
                     for i, dish in enumerate(dishes)}


def test_names_in_an_article():
    html = ("<article><div class=post-header><h1 class=page-header>Title</h1></div><h2 id=related-work>Related work</h2><p class=notice>Mind this"
            "<nav class=x>n</nav><div class=post-navigation>Next</div><div class=article-share>Share</div><div class=entry-footer>Tags</div></article>")
    assert page_text.main_text(html) == "Title\nRelated work\nMind this"


def test_article_without_furniture():
    html = ("<body><header>H</header><div class='cookie-notice'>c</div><article><header><h1>T &lt; t</h1></header><p>a<b>b</b>c <br>d"
            "<p>e<ul><li>x<li>y</ul><aside>no</aside><script>var t='</p>'</script><section id=comments><p>hi</section></article><footer>f")
    assert page_text.main_text(html) == "T < t\nabc d\ne\nx\ny"


@pytest.mark.parametrize(("html", "text"), [
    ("<form><nav>menu</nav><article><p>The whole story</article></form>", "The whole story"),
    ("<form><div>The whole story</div><div class=related><article>Next</article><article>Last</article></div></form>", "The whole story"),
    ("<div class='with-sidebar'><div>The whole story</div><div class=sidebar>Links</div></div>", "The whole story"),
    ("<div>A long list of places to go</div><div class='with-sidebar'><main>Story</main></div>", "A long list of places to go\nStory"),
    ("<div>Story</div><section id=comments><p>A comment longer than the story</section>", "Story")])
def test_wrappers_marked_as_furniture_keep_the_article(html, text):
    assert page_text.main_text(html) == text


def test_licences_named_and_quoted(spark):
    texts = ["Under the MIT License. Apache-license; mit LICENSE", "The GNU General Public License, version 3.",
             "Redistribution and use in source and binary forms, with or without modification, are permitted provided that", "license"]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found] == [
        (3, 2, 6, "apache,mit", "apache,mit"), (1, 2, 2, "gpl", "gpl,gpl-3.0"), (0, None, None, "", "bsd"), (0, None, None, "", "")]


def test_standard_headers_and_short_forms_are_found(spark):
    texts = {
        "it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3": "gpl,gpl-3.0",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc", "(CC BY 4.0)": "cc-by", "Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0", "a driving licence, by 4": ""}
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(texts.values()))


def test_toxicity_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = queries.toxicity_scores(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    counts = Counter((r.toxic, r.predicted) for r in scored.collect())
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts[1, 0]) and counts[0, 1] <= 0.05 * counts[0, 0]


def test_rows_are_picked_and_dropped_exactly(spark):
    docs = spark.createDataFrame([(i, "t") for i in range(500)] + [(None, "t")], "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in range(0, 600, 7)] * 2, "doc_id long")
    assert sorted(r.doc_id for r in rows.rows_with(docs, ids).collect()) == list(range(0, 500, 7))
    assert {r.doc_id for r in rows.rows_without(docs, ids).collect()} == {None, *range(500)} - set(range(0, 500, 7))
