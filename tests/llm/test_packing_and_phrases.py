"""Sequence packing, periodic runs and collocations against plain Python versions, on small made-up texts."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from wattline.llm import collocations, sequence_packing, word_runs

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, part string, number string, group string, runs string"


def sentence(r, n, letters="abcd"):
    return " ".join(r.choice(letters) + r.choice("xyz") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, blanks, a repeated row, a row without id or language, special tokens, a long text, clashing names."""
    r = random.Random(5)
    odd = [None, "", " \t\n ", "one", "ONE, one; one", "a<|endoftext|>b İx é café 日本", "x" * 500, sentence(r, 3000)]
    texts = odd + [sentence(r, r.randint(5, 120)) + ".\n" + "same old  story, " * r.randint(0, 9) for _ in range(60)]
    rows = [(i, t, ("en", "de", None)[i % 3], "p", "n", "g", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "same old story", None, None, None, None, None)], SCHEMA)


# Packing --------------------------------------------------------------------------------------

def test_pieces_hold_the_librarys_ids_and_fill_sequences_without_gaps(docs):
    from tokenizers import Tokenizer
    library, size = Tokenizer.from_file(TOKENIZER), 64
    rows = sequence_packing.pack_documents(docs, TOKENIZER, size).collect()
    ids = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: (row["doc_id"] or -1, row["start"])):
        assert row["length"] * 4 == len(row["ids"]) and row["start"] == row["piece"] * size
        ids[row["doc_id"]] += row["ids"]
    for row in docs.dropDuplicates(["doc_id"]).collect():
        want = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        copies = 2 if row["doc_id"] == 67 else 1
        assert sorted(np.frombuffer(ids[row["doc_id"]], "<u4").tolist()) == sorted(want * copies)
    places = defaultdict(list)
    for row in rows:
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1].tolist()] and ends[-1] <= size
    assert len(places) <= -(-sum(r["length"] for r in rows) // size) + 2


@pytest.mark.parametrize("lengths, want", [
    ([1034, 517, 497] * 90, 90),                  # only one way to fill them: longest-first packing needs more
    ([1025] * 7, 7), ([2048] * 5 + [1] * 2048, 6), ([], 0), ([3], 1),
])
def test_plan_uses_every_length_as_often_as_it_occurs(lengths, want):
    counts = np.bincount(np.array(lengths, np.int64), minlength=2049)
    plan = sequence_packing.plan_sequences(counts, 2048)
    used = Counter()
    for times, chosen in plan:
        assert sum(chosen) <= 2048
        used.update({length: n * times for length, n in Counter(chosen).items()})
    assert used == Counter(lengths) and sum(times for times, _ in plan) == want


# Runs -----------------------------------------------------------------------------------------

def runs_by_trial(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[at : end + q]
            if len(stretch) >= max(24, 3 * q) and all(stretch[p:] != stretch[:-p] for p in range(1, q)):
                found.append((at, len(stretch), q))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_trial_of_all_periods():
    r = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(r.randint(1, 4)):
            parts = [([r.choice("abcdefgh"[: r.randint(1, 8)]) for _ in range(r.randint(1, 20))] * 90)[: r.randint(0, 90)] for _ in range(r.randint(0, 4))]
            texts.append([w.encode() for part in parts for w in part])
        for words, found in zip(texts, word_runs.find_runs(texts)):
            assert [tuple(run) for run in found.tolist()] == runs_by_trial(words)


def test_runs_collapse_to_their_first_period(spark):
    refrain = "row row row your boat "
    rows = [(1, "begin " + refrain * 6 + "end"), (2, None), (3, ""), (None, "a " * 23), (5, "a\n" * 24), (5, "a\n" * 24)]
    found = word_runs.with_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], [tuple(run) for run in r["runs"]]) for r in found] == [
        (1, [(1, 30, 5)]), (2, []), (3, []), (None, []), (5, [(0, 24, 1)]), (5, [(0, 24, 1)])]
    assert [r["collapsed"] for r in found] == ["begin row row row your boat end", "", "", "a " * 22 + "a", "a", "a"]
    assert word_runs.run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# Collocations ---------------------------------------------------------------------------------

def phrases_by_count(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, n in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * n >= 80 * f[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), left, right))
        total = sum(n for p, n in f.items() if len(p) == 1)
        found += [(lang, i + 1, p, -a, left, right, total, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.mark.parametrize("group", [200_000, 20])
def test_collocations_equal_a_plain_count(docs, group):
    want = phrases_by_count([(r["lang"], r["text"]) for r in docs.collect()], 10, 40)
    assert len(want) > 50
    assert sorted(map(tuple, collocations.collocations(docs, 10, 40, group).collect())) == want


def test_tables_without_rows_or_words(spark):
    for rows in ([], [(1, None, None), (2, " ", "en")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        assert collocations.collocations(docs).count() == 0
        assert sequence_packing.pack_documents(docs, TOKENIZER).count() == len(rows)


def test_pair_counts_of_a_short_text_take_little_room():
    frame = pd.DataFrame({"lang": ["en"], "text": [sentence(random.Random(1), 5000, "abcdefghijklmnopqrstuvwxyz")]})
    rows = pd.concat(collocations._count_words_and_pairs(iter([frame])))
    assert 0 < rows["pairs"].dropna().map(len).sum() < 1_000_000


def test_suffixes_end_before_rare_phrases():
    # made-up words; each pair occurs often, most phrases of three words are rare
    r, every = random.Random(2), np.full(collocations.COUNTED_WORDS * collocations.COUNTERS // collocations.ROW, None)
    frame = pd.DataFrame({"lang": ["en"], "text": [" ".join(r.choice("abcdefghijklmnopqrst") for _ in range(30_000)) + " x y z" * 40]})
    rows = pd.concat(collocations._count_words_and_pairs(iter([frame]))).dropna(subset="row")
    bits = [bytes(collocations.ROW // 8) for _ in every]
    for found in collocations._frequent(30)(iter([rows])):
        for row, part in zip(found["row"], found["bits"]):
            bits[row] = part
    suffixes = pd.concat(collocations._suffixes(b"".join(bits))(iter([frame])))
    assert len(suffixes) < 500 and suffixes["n"].sum() == 30_120
    assert suffixes.set_index("suffix")["n"]["x y z x"] == 39
