"""Phrases whose words belong together, from the counts of all phrases of up to four words.

Each place in a text begins a suffix, cut after four words.  Equal suffixes lie in one subtree, whose inner nodes
are the shorter phrases; a phrase occurs as often as the leaves below it add up to.  The suffixes are divided by
their first words into groups that fit into memory: first words with too many suffixes are told apart by their
second word as well, and so on.  Each group's subtrees are built in one task, without the others.

A first pass counts words, pairs and triples of neighbours by their hash, in tables of fixed size.  What is counted too
rarely there is rare in fact, and no frequent phrase holds it; suffixes end before it.  Most places of a text have only rare
phrases, so few different suffixes are left to be shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.fingerprints import Stretches, joined, scramble
from wattline.llm.near_duplicates import SPACE
from wattline.llm.text import table, utf8
from wattline.session import new_run_folder, short_lived_shuffles

MAX_WORDS = 4
#: Capital letters become small ones, the marks that end a piece become line feeds, and a tab a blank.
PLAIN = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\x0b\x0c\r\t", bytes(range(97, 123)) + b"\n" * 9 + b" ")
#: Hashed counters are kept for phrases of up to so many words.
COUNTED_WORDS = 3
#: Number of counters for each length (a power of two), and of counters in one row of the table that adds them up.
COUNTERS, ROW = 1 << 24, 1 << 16
#: Texts are joined up to about this many bytes; their words and phrases take some 60 times as much room.
JOINED_BYTES = 1 << 19
#: Suffixes that one task holds at a time, about 400 bytes each.
GROUP_SUFFIXES = 100_000


@dataclass
class Words:
    """The words of many texts: places in ``data``, number of the language, and whether the next word follows in the same piece."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    lang: np.ndarray
    followed: np.ndarray
    prefixes: Stretches

    def keys(self, first: np.ndarray, last: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """A fingerprint of the language and the phrase from word ``first`` to word ``last``."""
        return scramble(self.prefixes.of(self.start[first], self.end[last]) + salts[self.lang[first]])

    def phrases(self, first: np.ndarray, last: np.ndarray) -> list[str]:
        return [self.data[a:b].decode("utf-8", "replace") for a, b in zip(self.start[first].tolist(), self.end[last].tolist())]


def _plain(text: str | None) -> bytes:
    data = utf8(text).translate(PLAIN)
    return b" ".join(filter(None, data.split(b" "))) if b"  " in data else data


def split_words(texts: pd.Series, langs: np.ndarray) -> Iterator[Words]:
    """Words of the texts in lower case; blanks between two words count as one."""
    done = 0
    for data, starts, lengths in joined([_plain(t) for t in texts], most=JOINED_BYTES):
        letters = np.frombuffer(data, np.uint8)
        apart = np.concatenate([[True], SPACE[letters], [True]])
        edge = np.flatnonzero(apart[1:] != apart[:-1])
        start, end = edge[::2], edge[1::2]
        owner = np.searchsorted(starts, start, side="right") - 1 + done
        followed = np.zeros(len(start), bool)
        followed[:-1] = (start[1:] == end[:-1] + 1) & (letters[end[:-1]] == 32)
        yield Words(data, start, end, langs[owner], followed, Stretches(data))
        done += len(lengths)


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Words of each batch that has any, with the names and salts of their languages."""
    for frame in frames:
        langs, names = pd.factorize(frame["lang"])
        salts = np.array([Stretches(b"\n" + utf8(name)).of([0], [-1])[0] for name in names], np.uint64)
        for words in filter(lambda w: len(w.start), split_words(frame["text"], langs)):
            yield words, np.asarray(names, object), salts


def _slots(words: Words, salts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2 and 3 words: the places where so many follow each other in a piece, and the counters of these phrases."""
    at = np.arange(len(words.start))
    for k in range(COUNTED_WORDS):
        if k:
            at = at[words.followed[at + k - 1]]
        yield at, (words.keys(at, at + k, salts) % np.uint64(COUNTERS)).astype(np.int64) + k * COUNTERS


def _count_words_and_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(COUNTED_WORDS * COUNTERS, np.uint8)
    for words, names, salts in _batches(frames):
        n = np.bincount(words.lang, minlength=len(names))
        yield pd.DataFrame({"lang": names, "n": n, "row": None, "pairs": None})
        for _, slots in _slots(words, salts):
            slot, n = np.unique(slots, return_counts=True)
            counts[slot] = np.minimum(counts[slot] + n, 255)
    rows = counts.reshape(-1, ROW)
    some = np.flatnonzero(rows.any(axis=1))
    if len(some):
        # A task sees few of all phrases, so its rows are mostly zeros.
        packed = [zlib.compress(rows[i].tobytes(), 1) for i in some]
        yield pd.DataFrame({"lang": None, "n": 0, "row": some, "pairs": packed})


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back; as Parquet, words and phrases take little room there."""
    path = new_run_folder(df.sparkSession, "phrases")
    with short_lived_shuffles(df.sparkSession):
        df.select("*").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _frequent(least: int):
    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for row, counts in zip(frame["row"].tolist(), frame["pairs"]):
                held = total.setdefault(row, np.zeros(ROW, np.uint16))
                np.minimum(held + np.frombuffer(zlib.decompress(counts), np.uint8), 255, out=held)
        if total:
            yield pd.DataFrame({"row": list(total), "bits": [np.packbits(held >= least).tobytes() for held in total.values()]})

    return add_up


def _suffixes(frequent: bytes):
    """Finds for each place the longest phrase of up to 4 words whose parts of up to 3 words may all be frequent."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(np.frombuffer(frequent, np.uint8)).view(bool)
        for words, names, salts in _batches(frames):
            often = np.zeros((COUNTED_WORDS, len(words.start) + MAX_WORDS), bool)
            for k, (at, slots) in enumerate(_slots(words, salts)):
                often[k, at] = bits[slots]
            first = np.flatnonzero(often[0])
            last, more = first.copy(), np.ones(len(first), bool)
            for size in range(2, MAX_WORDS + 1):
                # A phrase with one word more ends with a part that has to be frequent as well.
                part = min(size, COUNTED_WORDS)
                more &= often[part - 1, first + size - part]
                last += more
            _, one, n = np.unique(words.keys(first, last, salts), return_index=True, return_counts=True)
            if len(one):
                yield pd.DataFrame({"lang": names[words.lang[first[one]]], "suffix": words.phrases(first[one], last[one]), "n": n})

    return cut


def _subtree(least: int):
    def count(leaves: pd.DataFrame) -> pd.DataFrame:
        """Phrases that the sorted suffixes begin with, each with the sum of its leaves.

        A node above the words that define the group has leaves elsewhere as well, so it is listed however rare.
        """
        rows = sorted(zip(leaves["lang"], (s.split(" ") for s in leaves["suffix"]), leaves["n"].tolist(), leaves["depth"].tolist()))
        found, path, totals, lang, shared = [], [], [], None, 0

        def close(depth: int) -> None:
            while len(path) > depth:
                n = totals.pop()
                if n >= least or len(path) < shared:
                    found.append((lang, " ".join(path), n))
                path.pop()
                if totals:
                    totals[-1] += n

        for name, suffix, n, depth in rows:
            same = 0
            if name == lang:
                while same < len(path) and same < len(suffix) and path[same] == suffix[same]:
                    same += 1
            close(same)
            lang, shared = name, depth
            path += suffix[same:]
            totals += [0] * (len(suffix) - same)
            totals[-1] += n
        close(0)
        return pd.DataFrame(found, columns=["lang", "phrase", "n"])

    return count


def _grouped(suffixes: DataFrame, group_suffixes: int) -> DataFrame:
    """Adds ``depth``, the number of first words that name a suffix's group, and ``group``.

    Prefixes with more suffixes than fit into a group are extended by a word and counted again.  There are at most
    as many of them as groups, so their list is small beside the data and is sent to all tasks.
    """
    total = suffixes.count()
    groups = total // group_suffixes + 1
    prefix = lambda k: F.substring_index("suffix", " ", k)
    found, open_rows = suffixes.withColumn("depth", F.lit(1)), suffixes
    for k in range(1, MAX_WORDS):
        heavy = open_rows.groupBy("lang", prefix(k).alias("prefix")).count().where(F.col("count") > group_suffixes)
        heavy = _stored(heavy.select(F.col("lang").alias("of"), "prefix"))
        if heavy.isEmpty():
            break
        here = (F.col("lang") == F.col("of")) & (prefix(k) == F.col("prefix"))
        open_rows = open_rows.join(F.broadcast(heavy), here, "left_semi")
        deeper = F.when(F.col("prefix").isNotNull(), k + 1).otherwise(F.col("depth"))
        found = found.join(F.broadcast(heavy), here, "left").select("lang", "suffix", "n", deeper.alias("depth"))
    named = F.expr("substring_index(suffix, ' ', depth)")
    return found.withColumn("group", F.pmod(F.xxhash64("lang", named), F.lit(groups)))


def phrase_counts(docs: DataFrame, least: int = 30, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """The number of words of each language, and all phrases of 1 to 4 words that occur ``least`` times or more in it.

    ``least`` may be up to 255.  Phrases don't reach across ``.,;:!?`` or line ends.  Null texts are empty; a null
    language is ``und``.  Repeated rows count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    scan = _stored(texts.mapInPandas(_count_words_and_pairs, "lang string, n long, row int, pairs binary"))
    totals = scan.where("row IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    rows = scan.where("row IS NOT NULL").select("row", "pairs").repartition("row")
    # One bit for each counter: 6 MB, whatever the input.
    bits = bytearray(COUNTED_WORDS * COUNTERS // 8)
    with short_lived_shuffles(docs.sparkSession):
        for row, part in rows.mapInPandas(_frequent(least), "row int, bits binary").collect():
            bits[row * ROW // 8 : (row + 1) * ROW // 8] = part
    suffixes = texts.mapInPandas(_suffixes(bytes(bits)), "lang string, suffix string, n long")
    suffixes = _stored(suffixes.groupBy("lang", "suffix").agg(F.sum("n").alias("n")))
    counted = _grouped(suffixes, group_suffixes).groupBy("group").applyInPandas(_subtree(least), "lang string, phrase string, n long")
    phrases = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return totals, _stored(phrases)


def _first_and_rest(phrase: str, n_words: str, k: str) -> tuple:
    return F.expr(f"substring_index({phrase}, ' ', {k})"), F.expr(f"substring_index({phrase}, ' ', {k} - {n_words})")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Each language's ``top`` phrases by how much more often their parts come together than apart.

    A phrase that occurs ``a`` times, cut in two parts that occur ``l`` and ``r`` times, scores ``2000000 * a / (l + r)``,
    rounded down; its lowest-scoring cut counts.  Phrases that mostly occur inside a longer one are left out.
    """
    totals, found = phrase_counts(docs, least, group_suffixes)
    sizes = F.size(F.split("phrase", " "))
    held, phrases = found.withColumnRenamed("phrase", "part"), found.where(F.instr("phrase", " ") > 0)
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), sizes.alias("size")).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    first, rest = _first_and_rest("phrase", "size", "k")
    cuts = cuts.withColumns({"first": first, "rest": rest})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(held.select("lang", F.col("part").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) + CAST(r AS DECIMAL(19,0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.withColumn("size", sizes).where("size > 2").select("lang", "n", F.split("phrase", " ").alias("all"), "size")
    inner = inner.withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.groupBy("lang", F.array_join(F.slice("all", F.col("at"), F.col("length")), " ").alias("phrase")).agg(F.max("n").alias("longer"))
    wide = "decimal(19,0)"
    inside = 100 * F.col("longer").cast(wide) >= 80 * F.col("a").cast(wide)
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False)))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 collocations of each language in all documents."""
    return collocations(table(spark, folder, "documents"))
