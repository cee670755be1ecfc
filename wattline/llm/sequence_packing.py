"""Documents packed into as few training sequences as possible.

How the sequences are filled is decided on the histogram of lengths alone, so the driver's work doesn't grow with
the data.  A configuration is a list of lengths that fit into one sequence.  The linear program asks for how many
sequences each configuration is used so that all lengths are covered and the fewest sequences are needed.  It is
solved by multiplicative weights: every length has a price that falls as it gets covered, and a knapsack over the
prices finds the configurations worth most.  Whole numbers of them are taken; what is left over goes, longest
first, into sequences filled up as far as the remaining lengths allow.
"""

from __future__ import annotations

import os
import re
import struct
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattline.llm.text import table
from wattline.session import materialize

#: Parts of words that a task remembers from one text to the next.
REMEMBERED = 500_000
#: Parts of a word that are encoded on their own: letters, endings after an apostrophe, one digit or fraction, marks.
PARTS = re.compile(r"[^\W\d_\xb2\xb3\xb9\xbc-\xbe]+|'(?:s|t|re|ve|m|ll|d)|[\d\xb2\xb3\xb9\xbc-\xbe]|(?:[^\w\s]|_)+")
#: White space and printable characters up to the last of the Latin letters, none of which combines with another.
#: The dotted capital I is left out, as it becomes two characters in small letters.
LATIN = re.compile("[\x09-\x0d\x20-\x7e\xa1-\u012f\u0131-\u024f]*")
#: Rows that one task numbers at a time.
NUMBERED_ROWS = 1_000_000
#: Share of the linear program's sequences that is taken; the other lengths fill the gaps that rounding leaves.
KEPT = 0.95
END = b"\0\0\0\0"


# Token ids ------------------------------------------------------------------------------------

def word_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from text to its ids, each as 4 bytes, little end first, as the library gives them.

    It is for models that write words in small letters, split them as ``PARTS`` says and drop white space.  No
    token of such a model reaches over a blank, so words can be encoded one by one.  The parts of words in
    Latin letters go straight to the merges, each once; all other words pass through the whole library.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merge, spell = tokenizer.model.tokenize, ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    spelling = {c: spell(chr(c))[0][0] for c in range(0xA1, 0x250)}

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    class Known(dict):
        def __missing__(self, part: str) -> bytes:
            self[part] = ids = packed([t.id for t in merge(part if part.isascii() else part.translate(spelling))])
            return ids

    known = Known()

    def plain(text: str) -> bytes:
        return b"".join(map(known.__getitem__, PARTS.findall(text.lower())))

    def encode(text: str) -> bytes:
        if len(known) > REMEMBERED:
            known.clear()
        if LATIN.fullmatch(text) and "<|" not in text:
            return plain(text)
        words = text.replace("\n", " ").split(" ")
        other = {w: packed(tokenizer.encode(w, add_special_tokens=False).ids) for w in set(words) if "<|" in w or not LATIN.fullmatch(w)}
        return b"".join([other[w] if w in other else plain(w) for w in words])

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """``doc_id`` and the pieces of each document: ``piece``, ``start``, ``length`` and ``ids``.

    A document is the ids of its text, without special tokens added, and one id 0 as its end.  Longer ones
    than ``size`` are cut.  ``ids`` holds 4 bytes an id, little end first.  Null and empty texts are just the end.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = word_encoder(content)
        for texts in batches:
            yield pd.Series([encode(t or "") + END for t in texts])

    n = F.octet_length("all") / 4
    whole = docs.select("doc_id", encoded("text").alias("all"))
    cut = whole.select("doc_id", "all", F.explode(F.sequence(F.lit(0), (F.ceil(n / size) - 1).cast("int"))).alias("piece"))
    ids = F.substring("all", F.col("piece") * (4 * size) + 1, F.lit(4 * size))
    return cut.select("doc_id", "piece", (F.col("piece").cast("long") * size).alias("start"), (F.octet_length(ids) / 4).cast("long").alias("length"), ids.alias("ids"))


# Configurations -------------------------------------------------------------------------------

def knapsack(prices: np.ndarray, size: int) -> np.ndarray:
    """For every room up to ``size`` the highest total price of lengths that fit; ``prices`` is indexed by length."""
    best = np.zeros(size + 1)
    for room in range(1, size + 1):
        best[room] = max(best[room - 1], (prices[1 : room + 1] + best[room - 1 :: -1]).max())
    return best


def fractional_packing(counts: np.ndarray, size: int, step: float = 0.1, near: float = 0.01, rounds: int = 40) -> dict[tuple[int, ...], float]:
    """Configurations (lengths, longest first) and how often each is used, in fractions.

    Each round solves one knapsack, which tells for every length the worth of the best configuration that holds it.
    Configurations that come as near as ``near`` to the very best are used, each made of lengths that the round has
    used least, until every length has risen by ``step`` of its count.
    """
    covered, there, lengths = np.zeros(size + 1), counts > 0, np.arange(size + 1, dtype=float)
    used: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        open_ = there & (covered < 1)
        if not open_.any():
            break
        # At first all full configurations are worth the same; lengths that lag behind become dearer.
        prices = np.where(open_, lengths * np.exp(covered[open_].min() - covered), -np.inf)
        best = knapsack(prices, size)
        worth = prices + best[::-1]
        risen = np.where(open_, 0.0, np.inf)
        for length in np.flatnonzero(worth >= (1 - near) * worth.max())[::-1].tolist():
            if risen[length] >= step:
                continue
            chosen, room = [length], size - length
            while best[room] > 0:
                fits = prices[room:0:-1] + best[:room] >= (1 - near) * best[room]
                chosen.append(room - int(np.where(fits, risen[room:0:-1], np.inf).argmin()))
                room -= chosen[-1]
            n = Counter(chosen)
            amount = min((step - risen[c]) * counts[c] / k for c, k in n.items())
            if amount > 0:
                for c, k in n.items():
                    risen[c] += amount * k / counts[c]
                key = tuple(sorted(chosen, reverse=True))
                used[key] = used.get(key, 0.0) + amount
        covered[open_] += risen[open_]
    return used


def _fullest(left: np.ndarray, room: int) -> list[int]:
    """Lengths of those ``left`` that together come as near to ``room`` as any do, rather long than many."""
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in np.flatnonzero(left[: room + 1])[::-1].tolist():
        n, part = min(int(left[length]), room // length), 1
        while n > 0:
            part = min(part, n)
            before, reached = reached, (reached | reached << (part * length)) & mask
            steps.append((length, part, before))
            n, part = n - part, 2 * part
        if reached >> room:
            break
    at, chosen = reached.bit_length() - 1, []
    for length, part, before in reversed(steps):
        if not before >> at & 1:
            chosen += [length] * part
            at -= part * length
    return chosen


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[int, list[int]]]:
    """How many sequences to fill with which lengths, so that each length is used as often as it occurs.

    ``counts`` is indexed by length, up to ``size``.  The plan has at most a few entries for each length.
    """
    left, plan = counts.astype(np.int64), []
    left[0] = 0

    def fill(chosen: list[int], most: int | None = None) -> None:
        kinds, n = np.unique(chosen, return_counts=True)
        times = int((left[kinds] // n).min())
        times = times if most is None else min(times, most)
        if times:
            left[kinds] -= times * n
            plan.append((times, chosen))

    if left[size]:
        fill([size])
    used = fractional_packing(left, size)
    owed = 0.0
    for chosen, amount in sorted(used.items(), key=lambda u: (-sum(u[0]), u[0])):
        owed += KEPT * amount  # fractions add up, so rounding takes the share it should
        fill(list(chosen), int(owed))
        owed -= int(owed)
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        rest = _fullest(left, size - longest)
        left[longest] += 1
        fill([longest, *rest])
    return plan


# Placing --------------------------------------------------------------------------------------

def place_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``size``.

    Rows of one length are interchangeable, so each gets a number among its like and takes the place that the plan
    holds for that number.  Frequent lengths are numbered in parts.  The columns ``part`` and ``number`` are used up.
    """
    pieces = materialize(pieces)
    sizes = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most ``size`` rows
    counts = np.zeros(size + 1, np.int64)
    for length, n in sizes:
        counts[length] = n
    places, sequence = [], 0
    for times, chosen in plan_sequences(counts, size):
        offset = 0
        for length in dict.fromkeys(chosen):
            n = chosen.count(length)
            places.append((length, times * n, n, sequence, offset))
            offset += n * length
        sequence += times
    length, n_rows, each, first, offset = np.array(places, np.int64).reshape(-1, 5)[np.argsort([p[0] for p in places], kind="stable")].T
    # One line numbers all rows: those of shorter lengths come first.
    begin = np.cumsum(n_rows) - n_rows
    shorter = np.cumsum(counts) - counts

    @F.pandas_udf("sequence_id long, offset long")
    def placed(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        at = shorter[lengths.to_numpy()] + numbers.to_numpy()
        entry = np.searchsorted(begin, at, side="right") - 1
        turn, slot = np.divmod(at - begin[entry], each[entry])
        return pd.DataFrame({"sequence_id": first[entry] + turn, "offset": offset[entry] + slot * length[entry]})

    parts = int(counts.sum()) // NUMBERED_ROWS + 1
    order = [F.col(c) for c in pieces.columns if c != "ids"]
    rows = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = rows.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = before.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    rows = rows.withColumn("number", F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1)
    rows = rows.join(before, ["length", "part"]).withColumn("place", placed("length", F.col("number") + F.col("before")))
    return rows.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """The token pieces of all documents, each with its sequence and its place there (see :func:`token_pieces`)."""
    return place_pieces(token_pieces(docs, tokenizer_file, size), size)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = token_pieces(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
