"""Each operator on a few rows made up for the tests, odd ones included."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from ledgerflow.llm import benchmarks, embeddings, jaccard, licenses, lines, pii, toxicity, webpages
from ledgerflow.llm.components import components

RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdefgh"), 5)) for _ in range(300)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, texts, ids=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1.0, [i]) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, toxicity double, keys array<long>").repartition(2)


ODD = [None, "", " ", "one", "one", "\n\n", "a" * 3000, prose(4000, 1), "Ünïcödé 漢字   end"]


def test_similar_documents_match_brute_force(spark):
    base = prose(60, 2).split()
    texts = [*ODD, prose(4000, 1), *(" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 60, 7)), " ".join(base), " ".join(base).upper()]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(table(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_large_blocks_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 4)
    base = prose(80, 3).split()
    texts = [" ".join(base[:70 - k]) for k in range(12)]
    assert {r.component_id for r in jaccard.similar_documents(table(spark, texts)).collect()} == {0}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_and_edited_lines_go(spark):
    rng, base = np.random.default_rng(4), prose(8, 4)
    variants = [base]
    for _ in range(25):
        line = list(base)
        for _ in range(rng.integers(1, 5)):
            at = int(rng.integers(len(line)))
            [lambda: line.pop(at), lambda: line.insert(at, "z"), lambda: line.__setitem__(at, "q")][rng.integers(3)]()
        variants.append("".join(line))
    texts = [*ODD, *(f"short\n{v}\nshort\n{prose(9, 50 + i)}" for i, v in enumerate(variants))]
    group = list(range(len(variants)))
    for _ in variants:
        for a, b in combinations(range(len(variants)), 2):
            if distance(variants[a], variants[b]) <= 2:
                group[a] = group[b] = min(group[a], group[b])
    source = table(spark, texts)
    result = lines.deduplicate_lines(source)
    got = {r.doc_id: r.text for r in result.collect()}
    assert result.columns == source.columns and len(got) == len(texts)
    assert [got[i] for i in range(len(ODD))] == [t if i != 4 else "" for i, t in enumerate(ODD)]
    for i, v in enumerate(variants):
        own = texts[len(ODD) + i].split("\n")
        assert got[len(ODD) + i].split("\n") == [t for k, t in enumerate(own) if (t != v or group[i] == i) and (t != "short" or i == k == 0)]


def test_edits_allowed_grow_with_the_line(spark):
    words = {n: prose(n, 30 + n).split() for n in (12, 20, 40, 70, 140)}

    def changed(n, count):
        line = list(words[n])
        for k in range(count):
            line[(2 * k + 1) * n // (2 * count)] = "replacement"
        return " ".join(line)

    near = [changed(20, 1), changed(20, 2), changed(40, 3), changed(70, 5), changed(140, 8), " ".join(words[70][:-5]), "A line of 20 letter"]
    far = [changed(12, 1), changed(20, 3), changed(40, 4), changed(70, 6), changed(140, 9), "B line of 20 lettesr"]
    for others, stay in ((near, False), (far, True)):
        first = "\n".join([*map(" ".join, words.values()), "A line of 20 letters"])
        got = {r.doc_id: r.text for r in lines.deduplicate_lines(table(spark, [first, *others])).collect()}
        assert got == {0: first} | {i + 1: t if stay else "" for i, t in enumerate(others)}


def test_lines_of_many_words_need_no_keys_of_letters(spark):
    words = {n: prose(n, 60 + n).split() for n in (20, 64, 65, 66, 67, 68)}
    rows = spark.createDataFrame([(n, " ".join(w)) for n, w in words.items()], "id long, line string")
    counts = {r.id: r["count"] for r in lines.segment_keys(rows).groupBy("id").count().collect()}
    assert counts == {20: 5 + 5, 64: 5 + 18 + 8, 65: 5 + 18 + 8, 66: 18 + 8, 67: 18, 68: 18}

    # Two spaces more or less change four words, and the letters still tell that the lines are close.
    texts = [" ".join(w) for w in words.values()]
    joined = [t.replace(" ", "", 1)[::-1].replace(" ", "", 1)[::-1] for t in texts]
    got = {r.doc_id: r.text for r in lines.deduplicate_lines(table(spark, texts + joined)).collect()}
    assert got == dict(enumerate(texts + [""] * len(joined)))


def test_keys_of_lines_are_worked_out_once(spark, monkeypatch):
    plans, write = [], lines.staged

    def staged(df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, label)

    monkeypatch.setattr(lines, "staged", staged)
    base = prose(40, 90)
    rows = spark.createDataFrame(enumerate([base, base + " more", "one " + base, prose(40, 91), prose(40, 92)]), "id long, line string")
    members, listed = {}, {}
    for r in lines.segment_keys(rows).collect():
        members.setdefault(r.key, set()).add(r.id)
        listed[r.key, r.id] = listed.get((r.key, r.id), False) or r.listed
    expected = {(k, i, listed[k, i]) for k, ids in members.items() if len(ids) > 1 and any(listed[k, j] for j in ids) for i in ids}
    assert {tuple(r) for r in lines._shared_keys(rows).select("key", "id", "listed").collect()} == expected != set()
    assert sum(p.count("Generate explode") for p in plans) == 1


def test_vectors_match_brute_force(spark):
    x = RNG.normal(size=(90, 16))
    x[30:60] = x[:30] + RNG.normal(scale=0.12, size=(30, 16))
    x[60:75] = x[0] + RNG.normal(scale=0.05, size=(15, 16))
    rows = [(i, v.tolist(), i % 2 if i < 60 else 0) for i, v in enumerate(x)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [None] + [1.0] * 15, 0), (103, [float("nan")] * 16, 0), (104, x[0].tolist(), None), (105, [1.0], 0)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = {i: {j for j in range(90) if j != i and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93} for i in range(90)}
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert sum(r.n_links for r in got.values()) >= 0.97 * sum(map(len, links.values())) > 0
    assert all(got[i].n_links <= len(links[i]) for i in range(90))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(100, 106))


def test_leaks_are_found_in_any_order(spark):
    item = prose(40, 6).split()
    texts = [*ODD, " ".join(["x"] * 9 + item[20:] + ["y"] * 5 + item[:20]), prose(50, 7), " ".join(item[:25])]
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "one two"), (8, "")], "item_id long, text string")
    rows = benchmarks.find_leaks(table(spark, texts), items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in rows] == [(len(ODD), 5, 1.0, 2)]


def test_benchmark_items_may_have_text_ids(spark):
    items = spark.createDataFrame([("q-1", prose(20, 6))], "item_id string, text string")
    assert [(r.doc_id, r.item_id) for r in benchmarks.find_leaks(table(spark, [prose(20, 6), ""]), items).collect()] == [(0, "q-1")]


def test_place_of_each_of_many_notices():
    words = b"a " + b"cc by nc " * 20_000
    assert list(licenses.exact_places(words.strip(), "cc by nc")) == list(range(1, 60_000, 3))


def test_license_notices(spark):
    texts = [*ODD, "Used under the MIT License, or Apache-License version 2!", "under teh mit license", "GNU General Public License, version 3"]
    got = {r.doc_id: r for r in licenses.find_notices(table(spark, texts)).collect()}
    found = [[(p.label, p.word, p.exact) for p in got[i].places] for i in range(len(ODD), len(texts))]
    assert found == [[("mit", 1, True), ("apache-2", 6, True)], [("mit", 0, False)], [("gpl-3", 0, False)]]
    assert all(not got[i].places for i in range(len(ODD)))


def test_personal_data_patterns_follow_their_definitions():
    text = "a.b@c.d@e.fg 1.2.3.4.5 999.1.1.1 or 4111 1111-1111 1111 +1 (456) 555-2186 x@y +12 @z.com"
    want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    got = pii.pattern_spans(text)
    assert [s for s in got if s[0] == "email"] == want
    assert [text[a:b] for k, a, b in got if k != "email"] == ["1.2.3.4", "4111 1111-1111 1111", "+1 (456) 555-2186"]


def test_very_long_numbers_are_no_fault():
    zeros = "0" * 5000
    assert pii.pattern_spans(f"{zeros}.{zeros}1.2.3") == [("ip", 0, 10006)] and not pii.pattern_spans(f"1{zeros}.1.2.3")


def test_character_model_adds_other_spellings(spark):
    """Invented contacts; the model trains on them and finds one written differently."""
    rng = np.random.default_rng(8)
    texts = [f"{prose(9, i)} {WORDS[i % 90]}.{rng.integers(99)}@mail{i % 9}.example.com {prose(6, i + 1)} +1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)} "
             f"{prose(5, i + 2)}" for i in range(400)]
    docs = table(spark, [*texts, *ODD, f"{prose(8, 1)} (415) 555-2671 {prose(8, 2)}"])
    rows = {r.doc_id: r for r in pii.find_personal_data(docs, pii.fit_on(docs)).collect()}
    assert all(len(rows[i].base) == 2 and set(rows[i].base) <= set(rows[i].spans) for i in range(400))
    assert all(not rows[400 + i].spans for i in range(len(ODD)))
    assert [s.kind for s in rows[400 + len(ODD)].spans] == ["phone"]


def test_toxicity_on_held_out_rows(spark):
    texts = [prose(30, i) + (" gromble" if i % 4 == 0 else "") for i in range(400)] + ODD
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, toxic int")
    model = toxicity.fit_on(docs, labels)
    got = {r.doc_id: r.toxicity for r in toxicity.score_documents(docs, model).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400)) and all(0 <= s <= 1 for s in got.values())
    assert toxicity.without_toxic(docs, model).columns == docs.columns


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First <b>bold</b> text<p>Second<br>line %s</p>
<form><input>Sign up</form></article><div id=comments><p>Nice!</p></div><footer>&copy; site</footer></body></html>"""


def test_main_text(spark):
    rows = [(i, "http://a.example/%d" % i, PAGE % i) for i in range(8)] + [
        (20 + i, "http://b.example/%d" % i, f"<body><div>Our motto</div><div><p>Story {i}</p><span>Call us</span></div>") for i in range(8)] + [(8, None, None), (9, "", ""), (10, "x", "<p>a < b <i>c"), (10, "x", "<p>a < b <i>c")]
    got = Counter((r.page_id, r.text) for r in webpages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    want = [(i, f"Head & line\nFirst bold text\nSecond line {i}") for i in range(8)]
    assert got == Counter([*want, *((20 + i, f"Story {i}") for i in range(8)), (8, ""), (9, ""), (10, "a < b c"), (10, "a < b c")])


def test_template_text_inside_articles_goes(spark):
    def page(i):
        sections = "".join(f"<p>{prose(20, 700 + 10 * i + k)}</p><div class=up>Back to top</div>" for k in range(1 + i % 3))
        return f"<body><article><h1>{prose(3, 600 + i)}</h1>{sections}<p>Tell <b>your friends</b></p><p>Seen by <i>{i}</i></p></article></body>"

    rows = [(i, "http://c.example/%d" % i, page(i)) for i in range(9)] + [(9, "http://c.example/none", "")]
    got = {r.page_id: r.text for r in webpages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {9: ""} | {i: "\n".join([prose(3, 600 + i), *(prose(20, 700 + 10 * i + k) for k in range(1 + i % 3)), f"Seen by {i}"])
                            for i in range(9)}


def extracted(*sources):
    pages = [webpages.parse(s) for s in sources]
    fixed = webpages.template_texts(pages, True)
    return [webpages.main_text(p, fixed, webpages.marks_article(p)) for p in pages]


def test_headings_that_articles_share_stay():
    got = extracted(*(f"<article><h2>Introduction</h2><p>{prose(20, 900 + i)}</p><div>Read on</div><h2>More</h2></article>" for i in range(8)))
    assert got == [f"Introduction\n{prose(20, 900 + i)}" for i in range(8)]


def test_stray_quotes_and_deep_pages():
    assert extracted("<article><p title=Bob's>Text</p><p title='a > b'>more</p></article>", "<article><p>a" + "<i x='" * 8000) == ["Text\nmore", "a"]
    deep = "<article>" + "<div>" * 5000 + "inside" + "</div>" * 5000 + "<p>after</p></article>no"
    assert extracted(deep) == ["inside\nafter"]


def test_names_inside_articles_need_a_second_sign():
    article = ("<article><div class=post-header><h1>Head</h1></div><h2 id=related-work>Related work</h2><p id=search>Text</p>"
               "<section id=search><p>How to search</p></section><div class=share><a>Send</a></div></article>")
    assert extracted(article) == ["Head\nRelated work\nText\nHow to search"]
    assert extracted(*(f"<article><p>{prose(20, 800 + i)}</p><div class=comments><h3>Comments</h3><p>{prose(3, 820 + i)}</p></div></article>"
                   for i in range(8))) == [prose(20, 800 + i) for i in range(8)]


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(5, i) for i in range(6, 15)] + [(1, 1)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 20 for i in range(20, 41)} | {i: 5 for i in range(5, 15)}


@pytest.mark.parametrize("operator", [jaccard.similar_documents, lines.deduplicate_lines, licenses.find_notices])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    clean = [prose(40, 200 + i) for i in range(30)]
    leak = prose(30, 900)
    texts = [*clean, clean[0], leak + " more", None]
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = source = table(spark, texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == source.columns
    assert sorted(r.doc_id for r in docs.collect()) == [*range(30), 32]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {*range(30), 32}
