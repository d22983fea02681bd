"""Each corpus operator against a plain version of the same rules, on rows made up for the tests."""

import collections
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beatwise.llm import (
    fingerprints, license_scan, main_text, mixing, near_duplicates, packing, quality_rules, repeated_paragraphs, repeated_passages, url_rules,
)
from beatwise.llm.text_arrays import packed
from beatwise.operators import components
from beatwise.sources.tables import stored

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, id string, row long, key string"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def corpus():
    """Copies, near copies, shared passages and odd rows: null and empty texts, null and repeated ids, a long text."""
    rng = random.Random(5)
    shared, texts = sentence(rng, 90), []
    for i in range(30):
        texts.append("\n".join(sentence(rng, rng.choice([3, 40, 60])) for _ in range(4)))
    words = texts[3].split(" ")
    near = words[:20] + ["changed"] + words[21:]
    texts += [texts[0], texts[0].upper(), " ".join(near), texts[5] + "\n" + shared, shared + "\n" + texts[6], None, "", " \n\t", "one two", "One  two", "é" * 900, "aa " * 400]
    texts.append("\n".join(sentence(rng, 50) for _ in range(60)))
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None, "x", 1, None) for i, t in enumerate(texts)]
    return rows + [rows[4], (None, "text without id " * 10, None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), FIELDS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], FIELDS)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def classes(sets, percent):
    """Smallest member reachable over links, by comparing all pairs."""
    label = {k: k for k in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates(docs, nothing):
    sets = {r[0]: shingle_set(r[1]) for r in corpus() if r[0] is not None}
    label = classes(sets, 85)
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(rows) == len(corpus())
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)
    kept = near_duplicates.drop_near_duplicates(docs)
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted(k for k, v in label.items() if k == v) and kept.columns == docs.columns
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_pipeline_drops_copies_from_80_percent(spark):
    words = sentence(random.Random(6), 104).split()
    texts = [words, words[:50] + ["changed"] + words[51:70] + ["changed"] + words[71:], ["x"] + words[5:], words[:20] + ["a"] * 40]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    assert [round(100 * len(shingle_set(rows[0][1]) & shingle_set(t)) / len(shingle_set(rows[0][1]) | shingle_set(t))) for _, t in rows[1:2]] == [82]
    kept = corpus_pipeline.near_duplicate_removal(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3]
    assert [(near_duplicates.least_matches(p), near_duplicates.prefix_length(p)) for p in (80, 85, 100)] == [(35, 11), (40, 9), (64, 1)]


@pytest.mark.parametrize("compared", [5000, 1])  # no trigger is common, all are
def test_repeated_passages(docs, nothing, monkeypatch, compared):
    monkeypatch.setattr(repeated_passages, "COMPARED", compared)
    data = [(r[0], (r[1] or "").encode()) for r in corpus()]
    seen = collections.Counter(b[i:i + 400] for _, b in data for i in range(len(b) - 399))
    expected = []
    for doc_id, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        rest = bytes(x for x, g in zip(b, gone) if not g)
        expected.append((str(doc_id), len(b), sum(gone), len([p for p in bytes(gone).split(b"\0") if p]), rest))
    found = [(str(r.doc_id), r.n_bytes, r.n_removed, len(r.spans), bytes(r.rest)) for r in repeated_passages.cut_repeated_passages(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert repeated_passages.cut_repeated_passages(nothing).count() == 0


def test_repeated_paragraphs(docs, nothing):
    sets = {(r[0], i): shingle_set(line) for r in corpus() if r[0] is not None for i, line in enumerate((r[1] or "").split("\n"))
            if len(line.encode().split()) >= repeated_paragraphs.LEAST_WORDS}
    label = classes(sets, 80)
    cut = repeated_paragraphs.cut_repeated_paragraphs(docs)
    assert cut.columns == [*docs.columns, "removed_lines"]
    texts = {r[0]: r[1] for r in corpus() if r[0] is not None}
    rows = cut.collect()
    assert len(rows) == len(corpus())
    for r in rows:
        if r.doc_id is not None:
            gone = [i for d, i in sets if d == r.doc_id and label[d, i] != (d, i)]
            assert sorted(r.removed_lines or []) == gone
            rest = None if texts[r.doc_id] is None else "\n".join(x for i, x in enumerate(texts[r.doc_id].split("\n")) if i not in gone)
            assert r.text == rest
    assert repeated_paragraphs.cut_repeated_paragraphs(nothing).count() == 0


def test_strings_of_common_triggers_are_sent_once():
    rng = random.Random(11)
    texts = [sentence(rng, 100)[:420].encode() for _ in range(4)]
    wanted = [[{"row": i, "trigger": 1, "at": 10, "size": 405}] for i in range(4)]
    batch = pa.RecordBatch.from_pydict({"text": [packed(t) for t in texts], "wanted": wanted})
    sent = pa.Table.from_batches(repeated_passages._hashed_strings(400)([batch])).to_pydict()
    assert list(zip(sent["row"], sent["from"])) == [(i, 10 + j) for i in range(4) for j in range(6)]
    assert len(set(sent["string"])) == 24


def test_passages_inside_paragraphs(spark):
    rng = random.Random(8)
    a, b, c, d, e, f = (sentence(rng, 30) for _ in range(6))
    passage, listed = sentence(rng, 30), "\n".join(sentence(rng, 6) for _ in range(6))
    before, after = sentence(rng, 20), sentence(rng, 20)
    rows = [(1, f"{a} {passage} {b}"), (2, f"{c} {passage.upper()} {d}\nend"), (3, f"{e}\n{listed}"), (4, f"{f}\n{listed}"),
            (5, f"{passage[:60]} {sentence(rng, 3)}"), (6, f"{before}\n{listed}\n{after}"), (7, f"{passage} x {passage}")]
    cut = repeated_paragraphs.cut_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    found = {r.doc_id: r.text for r in cut.collect()}
    assert found == dict(rows) | {2: f"{c} {d}\nend", 4: f, 6: f"{before}\n{after}", 7: "x"}


def test_fingerprints(docs, nothing):
    known = sorted({r[:2] for r in corpus() if r[0] is not None})
    found = {r.doc_id: r for r in fingerprints.fingerprint_stability(docs.filter("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    assert len(found) == len(known)
    for i, (doc_id, text) in enumerate(known):
        text, following = text or "", known[(i + 1) % len(known)][1] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id].n_chars == len(text) and 0 <= found[doc_id].near_edited <= 1
    assert found[1].near_edited > 0.5 > found[1].near_next
    assert found[0].fingerprint == found[30].fingerprint
    assert fingerprints.fingerprint_stability(docs).count() == len(corpus())
    assert fingerprints.fingerprint_stability(nothing).count() == 0


def test_short_texts_have_anchors():
    rng = random.Random(7)
    marks = [fingerprints.fingerprint(sentence(rng, 20)[:n]) for n in range(1, 45) for _ in range(20)]
    long = [m for i, m in enumerate(marks) if i >= 20 * 15]
    assert all(marks) and len(set(long)) == len(long)
    assert fingerprints.likeness(long[0], long[1]) == 0 and fingerprints.fingerprint("") == ""


def test_insertions_keep_anchors():
    rng = random.Random(9)
    first, second, inserted = sentence(rng, 150), sentence(rng, 150), sentence(rng, 40)
    whole, longer, swapped = (fingerprints.fingerprint(" ".join(t)) for t in ([first, second], [first, inserted, second], [second, first]))
    assert fingerprints.likeness(whole, longer) > 0.85
    assert 0.4 < fingerprints.likeness(whole, swapped) < 0.85


def test_packing(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.token_pieces(docs).cache()
    placed = packing.place_pieces(pieces)
    ids = {r.sequence_id: r.ids for r in packing.token_sequences(placed).collect()}
    back = collections.defaultdict(list)
    for r in placed.orderBy("start").collect():
        assert ids[r.sequence_id][r.offset:r.offset + r.length] == r.ids
        back[r.doc_id].append(r)
    for doc_id, text, *_ in corpus():
        if doc_id is not None and doc_id != 4:
            whole = [i for r in back[doc_id] for i in r.ids]
            assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert sum(r.length for rows in back.values() for r in rows) == pieces.agg(F.sum("length")).first()[0]
    assert packing.pack_documents(nothing).count() == 0


def test_mixing(docs, nothing):
    plan = mixing.mixing_plan(docs).collect()
    assert len(plan) == len(corpus())
    assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 3 for r in plan)
    targets = {r.source: (r.target, r.source_size) for r in plan}
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(r.size for r in plan))
    assert all(t <= 3 * size + 1e-6 for t, size in targets.values())
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mixing_plan(docs.repartition(5)).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.count() == sum(r.copies for r in plan) and mixed.columns == docs.columns
    assert mixing.mixing_plan(nothing).count() == 0


def test_mixed_words_come_near_their_targets(spark):
    rng = random.Random(4)
    sizes = [rng.choice([5, 20, 80, 300]) for _ in range(240)] + [4000, 2500, 0]
    rows = [(i, "w " * n, f"s{i % 4}") for i, n in enumerate(sizes)]
    plan = mixing.mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target = collections.Counter(), {r.source: r.target for r in plan}
    for r in plan:
        taken[r.source] += r.taken
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - t) <= 5 for s, t in target.items())


def test_capped_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 990), (None, 0)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 30 and targets[None] == 0
    assert targets["b"] == pytest.approx(1970 * 2 / 3) and targets["c"] == pytest.approx(1970 / 3)


def test_quality(docs, nothing):
    rows = quality_rules.judge_quality(docs).collect()
    assert len(rows) == len(corpus())
    texts = {r[0]: r[1] or "" for r in corpus() if r[0] is not None}
    for r in rows:
        if r.doc_id is None:
            continue
        text = texts[r.doc_id]
        words = text.encode().split()
        count = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if count[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and r.kept <= (not r.base_failed)
    assert quality_rules.judge_quality(nothing).count() == 0
    assert quality_rules.keep_good_documents(docs).columns == docs.columns


def test_outliers_are_rejected(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.randint(50, 300)), "en", "s") for i in range(200)]
    rows += [(1000 + i, " ".join(w + "###" for w in sentence(rng, 100).split()), "en", "s") for i in range(10)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(1000, 1010))


def test_outliers_of_small_groups_are_rejected(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randint(50, 300)), "en" if i < 90 else f"l{i}", f"s{i % 30}") for i in range(120)]
    rows += [(1000 + i, " ".join(w + "###" for w in sentence(rng, 100).split()), lang, f"s{i}") for i, lang in enumerate(["en", "en", "xx", None])]
    for part in (rows, rows[:20] + rows[-1:]):
        judged = quality_rules.judge_quality(spark.createDataFrame(part, "doc_id long, text string, lang string, source string")).collect()
        assert {r.doc_id for r in judged if not r.kept} == {r[0] for r in part if r[0] >= 1000}


def test_licenses(docs, nothing, spark):
    filler = sentence(random.Random(1), 300)
    rows = [(1, f"{filler}\nReleased under the MIT License.\n{filler}"), (2, "ALL RIGHTS RESERVED"), (3, filler), (4, None), (5, "under the license")]
    found = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.at_word) for r in found} == {(1, "MIT", 300), (2, "all-rights-reserved", 0)}
    assert license_scan.find_notices(docs).count() == 0 and license_scan.find_notices(nothing).count() == 0


def test_urls(spark):
    page = lambda url: f'<link href="{url}" rel="canonical">' if url else None
    rows = [(1, "http://a.example.org/es/1", None), (2, "https://x.net/a?b#c", page("http://example.org/es/9")), (3, "http://x.net/a?b", ""),
            (4, "HTTP://WWW.Example.ORG/en/12", None), (5, "http://b.com/fr/", None), (6, "b.com/de/", None), (7, None, None),
            (8, "http://y.net/", page("/home")), (9, "http://badexample.org/es/", None), (1, "http://a.example.org/es/1", None)]
    rules = spark.createDataFrame(url_rules.DEFAULT_RULES, "host string, prefix string, verdict string")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("x.net", "/a", None, "block"), 3: ("x.net", "/a", None, "block"),
        4: ("www.example.org", "/en/12", "example.org/en/1", "block"), 5: ("b.com", "/fr/", "com/fr/", "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("y.net", "/", None, "allow"), 9: ("badexample.org", "/es/", "org/", "allow")}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("parts", [1000, 4, 1])  # all hosts are large, one is, none is
def test_main_text(spark, monkeypatch, parts):
    monkeypatch.setattr(main_text, "LARGE_HOSTS", parts)
    layout = ('<html><body><div id="cookie-notice"><p>We use cookies</div><div class="side sidebar"><p>aside</div><div class="post{n}"><h1>Title {n}</h1>'
              '<p>One&nbsp;two &amp; three<p>Four<br>five<script>var x = "</p>";</script><form>name <input></form></div>{more}<footer>end</footer>')
    comment = '<div class="reactions"><p>' + "a long reaction " * 40 + "</p></div>"
    rows = [(n, "http://h.net/", layout.format(n=n, more=comment if n == 3 else "")) for n in range(6)] + [(7, None, None), (8, "x", "")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: f"Title {n}\nOne two & three\nFour five" for n in range(6)} | {7: "", 8: ""}


@pytest.mark.parametrize("wrapper", ['<div class="content-sidebar-wrap">', '<div class="has-sidebar">', '<section id="no-comments">', '<div class="sidebar"><main>'])
def test_wrappers_named_after_other_parts(wrapper):
    aside = '<div class="sidebar widget"><p>Also read this</p></div><div class="comment-list"><p>A reader comments</p></div>'
    page = f'<html><body>{wrapper}<div class="story"><h1>Title</h1><p>{"The article has some words. " * 5}</div>{aside}</body></html>'
    blocks = main_text.read_blocks(page)
    assert main_text.text_at(blocks, None) == "Title\n" + " ".join(["The article has some words."] * 5)


def test_long_comments_stay_out():
    comments = '<div id="comments" class="comments-area"><p>' + "a long comment " * 40 + "</p></div>"
    blocks = main_text.read_blocks(f'<html><body><div class="post"><p>A short article.</p>{comments}</div></body></html>')
    assert main_text.text_at(blocks, None) == "A short article."


def test_passages_of_cut_paragraphs_stay_elsewhere(spark):
    rng = random.Random(12)
    start, end, passage, other = sentence(rng, 300), sentence(rng, 300), sentence(rng, 30), sentence(rng, 60)
    rows = [(1, f"{start} {end}"), (2, f"{start} {passage} {end}"), (3, f"{other} {passage}"), (4, f"{passage} {other[:40]}")]
    cut = repeated_paragraphs.cut_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    texts = {r.doc_id: r.text for r in cut.collect()}
    # The second document is a near copy of the first; its passage stays where it stands next.
    assert texts == {1: rows[0][1], 2: "", 3: rows[2][1], 4: other[:40]}


def test_equal_documents_are_mixed_alike(spark):
    docs = spark.createDataFrame([(i, "w " * 155, f"s{i % 3}") for i in range(200)], "doc_id long, text string, source string")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in (*settings, "spark.sql.shuffle.partitions")}
    plans = []
    try:
        for partitions in ("3", "8", "13"):
            for key, value in (settings | {"spark.sql.shuffle.partitions": partitions}).items():
                spark.conf.set(key, value)
            plans.append(sorted(map(tuple, mixing.mixing_plan(docs).collect())))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert plans[0] == plans[1] == plans[2]


def test_stages_keep_columns_of_any_name(spark):
    rng = random.Random(13)
    names = ["n_words", "_id", "_kept", "_rows", "_row", "removed_lines", "_copy", "_others", "component", "key"]
    rows = [(i, sentence(rng, 60), "en", "s", *[f"{n} {i}" for n in names]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= set(rows) and kept.count() >= 35
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= 40


def test_few_texts_travel_to_their_candidates(spark):
    rows, ids = spark.range(-3000, 20_000).withColumn("text", F.lit("a")), spark.range(-3000, 20_000, 7)
    found = near_duplicates.marked(rows, ids)
    assert ids.join(found, "id", "left_anti").isEmpty() and found.count() < ids.count() + 50


def test_stars_need_no_rounds(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(components, "stored", lambda df, name: tables.append(name) or stored(df, name))
    links = spark.createDataFrame([(1, i) for i in range(2, 9)] + [(10, 11), (12, 12)], "src long, dst long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 9)} | {10: 10, 11: 10, 12: 12} and len(tables) == 1
