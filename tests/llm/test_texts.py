"""The text operators against plain Python versions of what they compute, on small made-up texts."""

import os
import random
import tracemalloc
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from wattline.llm import (
    html_text, licences, line_quality, near_duplicates, neighbour_quality, piece_lattice, repeated_spans,
    source_mix, token_counts, top_k,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size string, places string, kept string"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioustrlnäé") for _ in range(r.randint(2, 8))) for _ in range(n))


def texts():
    base, passage = prose(1, 120), prose(2, 60)
    near = base.split()
    near[60] = "changed"
    found = [base, base, " ".join(near), base.upper(), None, "", " \n\t", "one two", "ONE two", "x" * 450, prose(3, 5000)]
    found += [prose(10 + k, 40) + "\n" + passage + "\n" + prose(30 + k, 40) for k in range(4)]
    return found


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, blanks, copies, a repeated row, a row without id, and columns named like those of the operators."""
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "r", "s", "p", "k") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[-1], (None, prose(9, 70), None, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    """Made-up labels: long texts are good, the others poor."""
    return spark.createDataFrame([(i, int(len(t or "") > 300), 0) for i, t in enumerate(texts())], "doc_id long, quality int, toxic int")


def test_repeated_spans_equal_a_search_for_every_string(docs):
    rows = docs.select("doc_id", "text").collect()
    raw = [(r["text"] or "").encode() for r in rows]
    seen = {}
    for i, t in enumerate(raw):
        for p in range(len(t) - 199):
            seen.setdefault(t[p : p + 200], []).append((i, p))
    gone = [set() for _ in raw]
    for places in seen.values():
        if len(places) > 1:
            for i, p in places:
                gone[i].update(range(p, p + 200))
    want = sorted((r["doc_id"] or -1, bytes(b for k, b in enumerate(t) if k not in g).decode("utf-8", "ignore")) for r, t, g in zip(rows, raw, gone))
    cut = repeated_spans.cut_repeats(docs)
    assert cut.columns == docs.columns
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in cut.collect()) == want


def test_crowded_anchors_are_split_without_loss(docs, monkeypatch):
    want = sorted(map(str, repeated_spans.cut_repeats(docs).collect()))
    monkeypatch.setattr(repeated_spans, "BUCKET_RUNS", 2)
    assert sorted(map(str, repeated_spans.cut_repeats(docs).collect())) == want


def test_duplicate_components_equal_a_comparison_of_all_pairs(docs):
    def shingles(text):
        w = (text or "").lower().encode().split() if (text or "").isascii() else near_duplicates.utf8(text).translate(near_duplicates.LOWER).split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect() if r["doc_id"] is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.duplicate_components(docs).where("doc_id IS NOT NULL").collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found} == {i: (g, len(sets[i])) for i, g in group.items()}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {g for g in group.values()} | {None}


def test_one_row_of_each_group_stays_also_for_repeated_rows_and_rows_without_id(spark):
    a, b, c, d = (prose(k, 60) for k in range(50, 54))
    rows = [(1, a), (1, a), (None, b), (None, b), (3, c), (None, c), (2, c), (4, d), (4, prose(54, 60))]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in [(1, a), (None, b), (2, c), *rows[-2:]])


def test_the_only_linked_pair_among_many_similar_texts_is_found(spark):
    passage = prose(60, 154)
    rows = [(i, " ".join([passage, *(f"own{i}x{k}" for k in range(25 if i in (200, 400) else 26))])) for i in range(600)]
    found = near_duplicates.duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["component_id"]) for r in found.where("doc_id <> component_id").collect()} == {(400, 200)}


def test_mix_meets_its_targets_and_repeats(docs):
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mix.mix_sources(docs.repartition(3)).collect()))


def test_mix_divides_by_weight(spark):
    r = random.Random(8)
    rows = [(i, "a " * r.randint(0, 60), "abc"[i % 3] if i % 4 else None) for i in range(800)]
    words = F.sum(source_mix.n_words(F.col("text"))).alias("n")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {r["source"]: r["n"] for r in docs.groupBy("source").agg(words).collect()}
    taken = {r["source"]: r["n"] for r in source_mix.mix_sources(docs).groupBy("source").agg(words).collect()}
    weights, targets, rest = {"a": 3, "b": 1, "c": 2, None: 3}, {}, 1.5 * sum(sizes.values())
    while over := [s for s in weights if rest * weights[s] / sum(weights.values()) > 2 * sizes[s]]:
        for s in over:
            targets[s] = 2 * sizes[s]
        rest -= sum(targets[s] for s in over)
        weights = {s: w for s, w in weights.items() if s not in over}
    targets |= {s: rest * w / sum(weights.values()) for s, w in weights.items()}
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_knapsack_reaches_the_best_sum():
    r = random.Random(4)
    for _ in range(200):
        lengths, copies = r.sample(range(2, 30), 4), [r.randint(0, 3) for _ in range(4)]
        budget = r.randint(0, 60)
        best = max(s for s in (sum(a * b for a, b in zip(lengths, k)) for k in __import__("itertools").product(*(range(c + 1) for c in copies))) if s <= budget)
        taken = source_mix.fill(budget, lengths, copies)
        assert sum(a * b for a, b in zip(lengths, taken)) == best
        assert all(0 <= t <= c for t, c in zip(taken, copies))


@pytest.mark.parametrize("lengths, budget, best", [([60_000, 61_000, 200_000], 125_000, 121_000), ([45_000, 50_000, 60_000], 100_000, 95_000)])
def test_few_long_documents_fill_the_budget_as_far_as_they_can(lengths, budget, best):
    import numpy as np

    for seed in range(20):
        taken = source_mix.take_lengths(np.array(lengths), np.ones(3, np.int64), budget, seed)
        assert taken.max() <= 1 and taken @ np.array(lengths) == best


def test_quality_counts_and_stage(docs, labels):
    counted = line_quality.judge(["a b c x a b c\n\na b c x a b c", None, ""], __import__("numpy").zeros(line_quality.N_FEATURES + 4))
    assert counted["n_words"].tolist() == [14, 0, 0]
    assert counted["n_dup_lines"].tolist() == [1, 0, 0]
    assert counted["n_repeat_words"].tolist() == [14, 0, 0]
    assert counted["base_failed"].all()
    kept = line_quality.keep_content(docs, labels)
    assert kept.columns == docs.columns
    assert {0, 10} <= {r["doc_id"] for r in kept.collect()}


def test_best_labels_equal_a_trial_of_all_sequences():
    import numpy as np

    rng = np.random.default_rng(3)
    theta = rng.normal(size=line_quality.N_FEATURES + 4)
    sequences = [rng.normal(size=(n, line_quality.N_FEATURES)) for n in (3, 0, 6, 1)]
    moves = theta[-4:].reshape(2, 2)
    for s, got in zip(sequences, line_quality.best_labels(sequences, theta)):
        value = lambda y: sum((s[t] @ theta[:-4]) * y[t] for t in range(len(s))) + sum(moves[a, b] for a, b in zip(y, y[1:]))
        assert value(got.tolist()) == pytest.approx(max(map(value, __import__("itertools").product((0, 1), repeat=len(s)))))


def test_neighbours_tell_kinds_of_text_apart():
    good, poor = [prose(k, 80) for k in range(40)], ["### " * 60 + prose(k, 5) for k in range(40)]
    model = neighbour_quality.Neighbours.fit(np.stack([neighbour_quality.term_counts(t) for t in good[:30] + poor[:30]]), [1] * 30 + [0] * 30)
    scores = model.scores([*good[30:], *poor[30:], None, ""])
    assert scores[:10].min() > 0.9 and scores[10:20].max() < 0.1
    assert ((scores >= 0) & (scores <= 1)).all()
    assert neighbour_quality.Neighbours.fit(np.zeros((0, neighbour_quality.N_TERMS), np.float32), []).scores(["a"]).tolist() == [0.5]


def test_token_counts_equal_the_library():
    with open(MODEL, "rb") as file:
        model = token_counts.load_model(file.read())
    parts, r = [" ", "  ", "\n", "the", "Th", "é", "\x00", "中", ".", "\t", "<s>", "ing", "▁", "#"], random.Random(5)
    tried = ["".join(r.choices(parts, k=r.randint(0, 9))) for _ in range(3000)]
    assert token_counts.counter(model, token_counts.whole_tokens(model))(tried) == [len(i) for i in model.encode(tried)]


def test_lattice_finds_the_best_paths(spark):
    with open(MODEL, "rb") as file:
        content = file.read()
    texts = ["", " a", "naïve  text\n\twith 中 and \x00", prose(1, 30), "\n\n one\n", "The train to the station was late."]
    scores = piece_lattice.piece_scores(spark.createDataFrame([(t, 1) for t in [*texts, None]], "text string, n int"), MODEL)
    library = token_counts.load_model(content)
    counts = Counter(chain.from_iterable(library.encode(texts)))
    shares = np.exp(scores + np.log(2)) - np.exp(piece_lattice.piece_scores(spark.createDataFrame([], "text string"), MODEL) + np.log(2))
    assert shares * sum(counts.values()) == pytest.approx([counts[i] for i in range(len(scores))], abs=1e-6)
    pieces = piece_lattice.Pieces(content, scores.tolist())

    def every(text):
        """All segmentations; no piece reaches across a blank."""
        if not text:
            return [(0.0, ())]
        starts = [(k, *pieces.ids[text[:k]]) for k in range(1, len(text) + 1) if text[:k] in pieces.ids]
        return [(score + s, (i, *ids)) for k, i, score in starts for s, ids in every(text[k:])]

    for text in ("there", "inging", "a", "to a tin", "no no", "stations"):
        best = sorted(every("▁" + text.replace(" ", "▁")), reverse=True)
        for n in (1, 2, 4, 9):
            (found, worth), = pieces.encode_all([text], n)
            assert worth == pytest.approx([s for s, _ in best[:n]])
            values = {ids: s for s, ids in best}
            assert len(set(map(tuple, found))) == len(found) and [values[tuple(ids)] for ids in found] == pytest.approx(worth)
    assert [pieces.decode(ids[0]) if ids else "" for ids, _ in pieces.encode_all(texts)] == texts
    assert pieces.encode_all(texts[-1:])[0][0][0] == library.encode(texts[-1])


def test_few_solved_words_are_held_and_change_no_result(monkeypatch):
    with open(MODEL, "rb") as file:
        content = file.read()
    model = token_counts.load_model(content)
    scores = [-1 - i / 1000 for i in range(model.get_piece_size())]
    rows = [prose(k % 7, 30) + " " + prose(100 + k, 30) for k in range(60)]
    want = piece_lattice.Pieces(content, scores).encode_all(rows)
    monkeypatch.setattr(piece_lattice, "REMEMBERED", 100)
    pieces, found = piece_lattice.Pieces(content, scores), []
    for row in rows:
        found += pieces.encode_all([row])
        assert len(pieces.known) + len(pieces.older) <= 2 * (100 + 60)
    assert found == want


def test_only_one_word_of_a_text_is_searched_for_its_second_path(monkeypatch):
    with open(MODEL, "rb") as file:
        content = file.read()
    model = token_counts.load_model(content)
    pieces, searched = piece_lattice.Pieces(content, [-1 - i / 1000 for i in range(model.get_piece_size())]), []
    search = pieces.search
    monkeypatch.setattr(pieces, "search", lambda lattice, n: searched.append(n) or search(lattice, n))
    rows = [prose(k, 50) + " 中é\U0001F642" for k in range(20)]
    found = pieces.encode_all(rows)
    assert len(searched) == len(rows)
    for row, (paths, scores) in zip(rows, found):
        words = [pieces.searched(w, 2) for w in token_counts.PRE_TOKEN.findall(" " + row)]
        assert paths[0] == [i for ids, _ in words for i in ids[0]] and len(paths) == 2
        assert scores[0] - scores[1] == pytest.approx(min(s[0] - s[1] for _, s in words if len(s) > 1))


def test_top_k_equals_all_products(spark):
    r = random.Random(6)
    rows = [(i, [r.randint(-9, 9) for _ in range(6)]) for i in range(300)] + [(i, [3, -2, 0, 1, 5, 5]) for i in range(300, 340)]
    odd = [(900, None), (901, [1, None]), (None, [1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    want = set()
    for q, v in rows:
        if q % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)
            want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scored[:5])}
    assert {tuple(x) for x in top_k.top_k(vectors, F.col("vec_id") % 20 == 0, shard_rows=100, query_rows=7).collect()} == want


def test_top_k_searches_a_shard_for_many_queries_at_once():
    """The hits of each are right, also with equal, zero and far larger vectors and a repeated id."""
    r = np.random.default_rng(3)
    vectors = r.integers(-99, 99, (500, 12))
    vectors[:40], vectors[40:60], vectors[60] = vectors[0], 0, 2**24
    ids = r.permutation(500)
    ids[7] = ids[8]
    shard = top_k.Shard(ids, vectors)
    asked = np.arange(0, 500, 9)
    found = list(shard.search(ids[asked], vectors[asked], 5))
    assert len(found) == len(asked)
    for q, (near, scores) in zip(asked, found):
        every = sorted((-int(v @ vectors[q]), int(i)) for i, v in zip(ids, vectors) if i != ids[q])
        assert [(-int(s), int(i)) for i, s in zip(near, scores)] == every[:5]


def test_page_text_drops_asides_and_what_a_site_repeats(spark):
    page = "<title>t</title><div class=x><p>Our site &amp; friends</div><div id=b><h1>Title {0}</h1><p>Words  of<br>page {0} &lt;3</div><nav>menu</nav><div class='cookie-note'>ok</div><script>'</p>'</script>"
    rows = [(i, "http://a.example/" + str(i), page.format(i)) for i in range(12)] + [(50, None, None), (51, "x", ""), (52, "http://b.example", "<p>one<p>two")]
    found = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nWords of page {i} <3" for i in range(12)} | {50: "", 51: "", 52: "one\ntwo"}


def test_wrappers_keep_the_article_and_asides_go():
    """Class names that only contain the name of an aside, and forms around a page, leave its text alone."""
    article = "<h1>Title</h1><p>The first <script>x()</script>part.</p><p>The second part, which is longer.</p>"
    text = ["Title", "The first part.", "The second part, which is longer."]
    around = [
        '<div class="site has-sidebar"><article>{}</article></div>', '<main class="no-sidebar">{}</main>', '<div class="elementor-widget-container">{}</div>',
        '<article class="post category-social">{}</article>', '<form action="/"><div>{}</div></form>', '<div id="page-banner"><main>{}</main></div>',
    ]
    aside = '<div class="site-footer">f</div><div id="cookieNotice">c</div><nav>n</nav><div class="comments"><article>' + "A long reply. " * 90 + "</article></div>"
    for each in around:
        assert html_text.Page(each.format(article) + aside).row()[1] == text, each


def test_page_text_with_teasers_layouts_and_odd_tables(spark):
    long = "Some words of page {0} that go on for a while, longer than any teaser."
    teaser = "<div><h1>T{0}</h1><p>" + long + "</p></div><article>Read page {0}5 too</article>"
    side = ["<div class=box><p>We sell boats</p></div>", "<div class=box><p>Ask the forum</p></div>", "<div class=box><p>Latest posts</p></div>"]
    rows = [(i, "http://c.example/" + str(i), side[i % 3] + "<p>" + long.format(i) + "</p>", "m", "t") for i in range(18)]
    rows += [(90, "http://d.example/", teaser.format(9), "m", None), (90, "http://d.example/", teaser.format(9), "m", None), (None, None, "<svg><p>a</svg><b>b", None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, mark string, template string")
    found = sorted((r["page_id"] or 0, r["text"]) for r in html_text.main_text(table).collect())
    other = "\n".join(["T9", long.format(9), "Read page 95 too"])
    assert found == sorted([(0, "b"), *((i, long.format(i)) for i in range(18)), (90, other), (90, other)])
    assert html_text.main_text(table.limit(0)).count() == 0


def test_licences_are_named_and_other_sentences_are_not(spark, docs):
    """A wrapped grant, a licence within a longer sentence, and talk of licences that grants nothing."""
    grant = licences.STATEMENTS["MIT"][-1].split()
    wrapped = "\n".join(" ".join(grant[i : i + 9]) for i in range(0, len(grant), 9))
    longer = "Our small tool for gardeners, which " + prose(7, 12) + ", is released under the MIT License and welcomes help."
    lines = [wrapped, longer, "It is licensed under the Apache License, version 2.0", prose(7, 30), "The driver lost a license. " + prose(8, 20)]
    rows = docs.select("doc_id", "text", F.col("row").alias("words"), F.col("kept").alias("family"))
    rows = rows.unionByName(spark.createDataFrame([(100, "\n \n".join(lines), "w", "f")], "doc_id long, text string, words string, family string"))
    found = licences.licence_sentences(rows, ["doc_id", "words", "family"]).where(F.col("family") != licences.UNKNOWN)
    assert {(r["doc_id"], r["paragraph_no"], r["family"], r["words"]) for r in found.collect()} == {(100, 0, "MIT", "w"), (100, 1, "MIT", "w"), (100, 2, "Apache", "w")}


def test_the_model_learns_from_every_ordinary_sentence(spark):
    """20,000 made-up sentences, each with a copy, and a statement that isn't ordinary."""
    text = F.expr("if(id = 20000, 'Released under the MIT License.', concat('The boat left pier', id))")
    rows = spark.range(20_001).select(text.alias("sentence"))
    assert [tuple(r) for r in licences.ordinary_terms(rows.union(rows)).collect()] == [(["the"], 40_000)]


def test_empty_tables_give_empty_results(docs, labels):
    none, no_labels = docs.limit(0), labels.limit(0)
    assert line_quality.keep_content(none, no_labels).count() == 0
    assert near_duplicates.keep_one_of_each(none).count() == 0
    assert repeated_spans.cut_repeats(none).count() == 0
    assert source_mix.mix_sources(none).count() == 0
    assert piece_lattice.encode_documents(none, MODEL).count() == 0
    assert licences.licence_sentences(none, ["doc_id"]).count() == 0


def test_rows_without_text_have_no_tokens(docs):
    for counted in (piece_lattice.encode_documents(docs, MODEL), token_counts.with_token_counts(docs, MODEL)):
        found = {r["doc_id"]: r["n_tokens"] for r in counted.collect()}
        assert found[4] == found[5] == 0 < found[6]


def test_search_for_repeats_holds_few_texts_at_a_time():
    # random bytes, made up for the test
    texts = [np.random.default_rng(i).bytes(2000) for i in range(1500)]
    tracemalloc.start()
    found = sum(len(count) for *_, count in repeated_spans.runs_of(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 1500 and peak < 150e6


def test_repeats_are_sorted_a_few_runs_at_a_time():
    # random bytes, made up for the test; each piece occurs twice
    n, data = 20_000, np.random.default_rng(1).bytes(275 * 10_000)
    pieces = [data[i // 2 * 275 :][:275] for i in range(n)]
    runs = pd.DataFrame({"text_id": range(n), "start": 0, "anchor": np.arange(n) // 2, "parts": 1, "piece": pieces, "part": 0})
    tracemalloc.start()
    found = pd.concat(repeated_spans._sorted_bucket(iter([runs[:9_999], runs[9_999:]])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(found["text_id"]) == list(range(n)) and set(found["place"]) == {76} and peak < 150e6


def test_quality_describes_few_texts_at_a_time(docs, labels, monkeypatch):
    judged, judge, sizes = line_quality.line_judge(docs, labels), line_quality.judge, []
    monkeypatch.setattr(line_quality, "judge", lambda texts, theta: sizes.append(len(texts)) or judge(texts, theta))
    some = pd.Series([*texts(), prose(4, 80)] * 400)
    found = judged.func(some)
    assert sum(sizes) == len(some) == len(found) and max(sizes) <= 2000
    assert found["n_words"].tolist() == [len((t or "").encode().split()) for t in some]
    assert list(judged.func(some[:0]).columns) == list(found.columns)
