"""Encodes texts as the n best sequences of vocabulary pieces, and decodes them.

All ways to cut a text into pieces form a lattice whose paths are worth the sum of their pieces' scores.
A forward Viterbi pass finds the best score up to each character.  A search from the end back to the start
uses these as its estimate of what is still to come; as they are exact, it finds paths strictly from best to worst.
A piece's score is the logarithm of its probability, which Spark counts in the texts as the library encodes them.
No piece reaches across the start of a word, so each word has a lattice of its own.  The forward pass takes many new words at once,
one character of all of them after the other, and keeps what the second best way to each character is worth.  That tells
in which word of a text the next best path is; only such words are searched.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import chain, count
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.text import table
from wattline.llm.token_counts import BATCH, BLANK, PRE_TOKEN, load_model, splits_at_blanks

#: Solved words that make up one generation, about 200 bytes each; a process holds two generations.
REMEMBERED = 200_000
#: So many different words are counted before the library encodes them.
COUNTED = 100_000
ENCODED = "ids array<int>, others array<array<int>>, scores array<double>"
#: By character: the best score up to it, the last step of the path with that score, and all steps that end there.
#: A step is where it starts, its ids and its score.
Lattice = tuple[list[float], list[tuple], list[list[tuple]]]
#: Longer words are solved one by one, and so many characters of others at a time, some 500 bytes of memory each.
LONG, CHARACTERS = 40, 100_000


@dataclass
class Solved:
    """By word: the number of ids on the best path, its score, and the smallest loss of any other path; ``ids`` of all words in a row."""

    ids: np.ndarray
    n: np.ndarray
    scores: np.ndarray
    losses: np.ndarray

    def __post_init__(self):
        self.first = np.cumsum(self.n) - self.n

    def take(self, rows: np.ndarray) -> Solved:
        n = self.n[rows]
        ids = self.ids[np.repeat(self.first[rows] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        return Solved(ids, n, self.scores[rows], self.losses[rows])

    @staticmethod
    def together(parts: list[Solved]) -> Solved:
        return Solved(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Solved)))


NOTHING = Solved(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))


class Pieces:
    """The pieces of a SentencePiece model and their ``scores`` by id; characters without a piece fall back to bytes."""

    def __init__(self, content: bytes, scores: list[float]):
        model = load_model(content)
        if not splits_at_blanks(model):
            raise ValueError("the model's pieces or its normalization reach across blanks")
        self.ids, self.values, byte_ids = {}, [b""] * model.get_piece_size(), {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                self.values[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = (i, scores[i])
                self.values[i] = piece.replace(BLANK, " ").encode()
        #: What each piece and each ending of one stands for; None for mere endings.
        self.endings: dict[str, tuple | None] = {p[k:]: None for p in self.ids for k in range(1, len(p))}
        self.endings.update((p, ((i,), s)) for p, (i, s) in self.ids.items())
        #: A byte is worth less than any other piece.
        self.byte_score = min(s for _, s in self.ids.values()) - 10
        self.byte_ids = byte_ids
        self.byte_numbers = np.array([byte_ids.get(b, 0) for b in range(256)])
        #: The rows of words solved lately, and of those of the generation before.
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}
        self.solved, self.solved_before = NOTHING, NOTHING
        #: The beginnings of all pieces are numbered.  ``moves`` has each number with the character that follows, in order, ``reached``
        #: the number of the longer beginning.
        numbers, moves = {"": 0}, {}
        for piece in self.ids:
            for k in range(1, len(piece) + 1):
                if piece[:k] not in numbers:
                    moves[numbers[piece[: k - 1]] << 21 | ord(piece[k - 1])] = numbers[piece[:k]] = len(numbers)
        self.moves = np.array(sorted(moves), np.int64)
        self.reached = np.array([moves[m] for m in self.moves.tolist()], np.int64)
        self.piece_ids, self.piece_scores = np.zeros(len(numbers), np.int64), np.full(len(numbers), -np.inf)
        for piece, (i, score) in self.ids.items():
            self.piece_ids[numbers[piece]], self.piece_scores[numbers[piece]] = i, score
        self.longest = max(map(len, self.ids))

    def extend(self, lattice: Lattice, word: str) -> None:
        """Carries the forward pass on to the end of ``word``; ``lattice`` covers a beginning of it."""
        best, came, steps = lattice
        piece_at = self.endings.get
        for end in range(len(best), len(word) + 1):
            found, top, last = [], float("-inf"), None
            for i in range(end - 1, -1, -1):
                entry = piece_at(word[i:end], 0)
                if not entry:
                    if i == end - 1:
                        raw = word[i].encode("utf-8", "surrogatepass")
                        found.append(last := (i, tuple(self.byte_ids[b] for b in raw), self.byte_score * len(raw)))
                        top = best[i] + last[2]
                    if entry == 0:
                        break
                    continue
                step = (i, *entry)
                found.append(step)
                if (score := best[i] + step[2]) >= top:
                    top, last = score, step
            best.append(top)
            came.append(last)
            steps.append(found)

    def search(self, lattice: Lattice, n: int) -> tuple[list[tuple[int, ...]], list[float]]:
        """The ``n`` best paths through a lattice, best first, and their scores."""
        best, came, steps = lattice
        found, scores, order = [], [], count()
        heap: list = [(-best[-1], next(order), len(best) - 1, 0.0, None)]
        while heap and len(found) < n:
            total, _, at, behind, path = heappop(heap)
            # The best step back costs nothing by the exact estimate, so only the others need to wait in the heap.
            while at:
                chosen = came[at]
                if len(found) + 1 < n:
                    for step in steps[at]:
                        if step is not chosen:
                            i, piece, score = step
                            heappush(heap, (-(best[i] + score + behind), next(order), i, score + behind, (piece, path)))
                at, piece, score = chosen
                behind += score
                path = (piece, path)
            ids: list[int] = []
            while path:
                ids += path[0]
                path = path[1]
            found.append(tuple(ids))
            scores.append(-total)
        return found, scores

    def searched(self, word: str, n: int) -> tuple[list[tuple[int, ...]], list[float]]:
        """The ``n`` best paths through a word, best first, and their scores."""
        lattice: Lattice = ([0.0], [()], [[]])
        self.extend(lattice, word.replace(" ", BLANK))
        return self.search(lattice, n)

    def solve(self, words: list[str]) -> tuple[list[str], Solved]:
        """The best path of each word, in the order of the words returned."""
        words = sorted(words, key=len, reverse=True)
        parts, at = [], 0
        while at < len(words):
            if len(words[at]) > LONG:
                found, scores = self.searched(words[at], 2)
                loss = scores[0] - scores[1] if len(scores) > 1 else np.inf
                parts.append(Solved(np.array(found[0], np.int32), np.array([len(found[0])]), np.array(scores[:1]), np.array([loss])))
                at += 1
            else:
                some = words[at : at + max(1, CHARACTERS // len(words[at]))]
                parts.append(self.solve_together(some))
                at += len(some)
        return words, Solved.together([NOTHING, *parts])

    def steps(self, chars: np.ndarray, after: Callable[[np.ndarray, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the pieces of each length that begin at each character.

        ``after`` gives the place of the character so many further in the same word, or -1.  A character without a piece has the id
        ``-1 - character`` and is worth its bytes.
        """
        ids, scores = np.zeros((self.longest, len(chars)), np.int64), np.full((self.longest, len(chars)), -np.inf)
        begin, number = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        for k in range(self.longest):
            at = after(begin, k)
            move = number << 21 | chars[at]
            found = np.minimum(np.searchsorted(self.moves, move), len(self.moves) - 1)
            goes_on = (at >= 0) & (self.moves[found] == move)
            begin, number = begin[goes_on], self.reached[found[goes_on]]
            ids[k, begin], scores[k, begin] = self.piece_ids[number], self.piece_scores[number]
        alone = np.flatnonzero(scores[0] == -np.inf)
        lone = chars[alone]
        ids[0, alone], scores[0, alone] = -1 - lone, self.byte_score * (1 + (lone > 0x7F) + (lone > 0x7FF) + (lone > 0xFFFF))
        return ids, scores

    def solve_together(self, words: list[str]) -> Solved:
        """The best paths of words of moderate length, the longest first."""
        sizes = np.array(list(map(len, words)))
        # The first characters of all words come first, then the second ones, and so on; longer words come before shorter ones.
        n = np.concatenate([np.searchsorted(-sizes, -np.arange(sizes[0])), np.zeros(self.longest, np.int64)])
        first = np.cumsum(n) - n
        place = np.repeat(np.arange(len(n)), n)
        word = np.arange(len(place)) - first[place]
        text = np.frombuffer("".join(words).replace(" ", BLANK).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        chars = text[(np.cumsum(sizes) - sizes)[word] + place]
        ids, scores = self.steps(chars, lambda at, k: np.where(word[at] < n[place[at] + k], first[place[at] + k] + word[at], -1))

        # By character: the best score up to its end, the second best, and the length of the last piece, less one.
        best, second, length = np.full(len(chars), -np.inf), np.full(len(chars), -np.inf), np.zeros(len(chars), np.int64)
        for p in range(sizes[0]):
            before = best[first[p - 1] : first[p - 1] + n[p]] if p else np.zeros(n[0])
            for k in range(self.longest):
                if not (m := n[p + k]):
                    break
                to = slice(first[p + k], first[p + k] + m)
                score = before[:m] + scores[k, first[p] : first[p] + m]
                # Of equal scores the longest last piece wins, which comes first.
                length[to][score > best[to]] = k
                np.maximum(second[to], np.minimum(best[to], score), out=second[to])
                np.maximum(best[to], score, out=best[to])

        left, end = np.arange(len(words)), sizes - 1
        total = best[first[end] + left]
        behind, loss = np.zeros(len(words)), np.full(len(words), np.inf)
        owners, found = [], []
        while len(left):
            at = first[end] + left
            loss[left] = np.minimum(loss[left], total[left] - (second[at] + behind[left]))
            end = end - length[at]
            step = length[at], first[end] + left
            behind[left] += scores[step]
            owners.append(left)
            found.append(ids[step])
            left, end = left[end > 0], end[end > 0] - 1
        owner, flat = np.concatenate(owners[::-1]), np.concatenate(found[::-1])
        order = np.argsort(owner, kind="stable")
        owner, flat = owner[order], flat[order]
        lone = -1 - flat[flat < 0]
        if len(lone):
            size = np.ones(len(flat), np.int64)
            size[flat < 0] = 1 + (lone > 0x7F) + (lone > 0x7FF) + (lone > 0xFFFF)
            owner, flat = np.repeat(owner, size), np.repeat(flat, size)
            flat[flat < 0] = self.byte_numbers[np.frombuffer("".join(map(chr, lone.tolist())).encode("utf-8", "surrogatepass"), np.uint8)]
        return Solved(flat.astype(np.int32), np.bincount(owner, minlength=len(words)), total, loss)

    def rows_of(self, words: list[str]) -> np.ndarray:
        """Where ``solved`` has each word, after solving the new ones."""
        if len(self.known) > REMEMBERED:
            # Words still in use come back from the older generation; the others go with it.
            self.known, self.older, self.solved, self.solved_before = {}, self.known, NOTHING, self.solved
        new = set(words) - self.known.keys()
        again = list(new & self.older.keys())
        fresh, solved = self.solve(list(new.difference(again)))
        back = self.solved_before.take(np.fromiter(map(self.older.__getitem__, again), np.int64, len(again)))
        self.known.update(zip(chain(again, fresh), range(len(self.known), len(self.known) + len(new))))
        self.solved = Solved.together([self.solved, back, solved])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def best_paths(self, texts: list[str], n: int = 2) -> Iterator[tuple[list[np.ndarray], list[float]]]:
        """For each text the ids and the scores of the ``n`` best paths through it, best first."""
        split = [PRE_TOKEN.findall(" " + t) if t else [] for t in texts]
        rows = self.rows_of(list(chain.from_iterable(split)))
        found, at = self.solved.take(rows), 0
        worth = found.scores.tolist()
        for words in split:
            if not words:
                yield [], []
                continue
            here = slice(at, at + len(words))
            first, least, total = found.first[here], found.losses[here], sum(worth[here])
            ids = found.ids[first[0] : first[-1] + found.n[here][-1]]
            # The n best paths leave the best one in at most n - 1 words, and only in those where that costs least.
            cheap = [int(least.argmin())] if n == 2 else np.argsort(least, kind="stable")[: n - 1].tolist()
            paths: list[tuple[float, dict[int, tuple[int, ...]]]] = [(0.0, {})]
            for word in cheap:
                others, scores = self.searched(words[word], n)
                more = [(loss + (scores[0] - s), {**changed, word: path}) for loss, changed in paths for s, path in zip(scores[1:], others[1:])]
                paths = nsmallest(n, paths + more, key=itemgetter(0))
            chosen = []
            for _, changed in paths:
                parts, done = [], 0
                for word in sorted(changed):
                    start = first[word] - first[0]
                    parts += [ids[done:start], np.array(changed[word], np.int32)]
                    done = start + found.n[at + word]
                chosen.append(np.concatenate([*parts, ids[done:]]))
            yield chosen, [total - loss for loss, _ in paths]
            at += len(words)

    def encode_all(self, texts: list[str], n: int = 2) -> list[tuple[list[list[int]], list[float]]]:
        """``best_paths`` as lists of numbers."""
        return [([ids.tolist() for ids in paths], scores) for paths, scores in self.best_paths(texts, n)]

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids; blocks that stand for blanks come back as blanks."""
        return b"".join(map(self.values.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def pieces_of(content: bytes, scores: bytes) -> Pieces:
    """The model's pieces, kept with the words solved so far for the next tasks of the same Python process."""
    return Pieces(content, np.frombuffer(scores).tolist())


def piece_scores(texts: DataFrame, model_file: str) -> np.ndarray:
    """By id, the logarithm of each piece's probability, from the column ``text`` of all rows.

    One half of the probability is the piece's share of all tokens when the library encodes the texts.  The other half falls with its
    rank in the vocabulary, so that common words which these texts lack stay whole as well.
    """
    with open(model_file, "rb") as file:
        content = file.read()
    model = load_model(content)

    def count_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_model(content)
        blank, words, counts = encoder.piece_to_id(BLANK), Counter(), np.zeros(encoder.get_piece_size())

        def add() -> None:
            # The library puts a blank before each text.  A word brings its own, but one at a line feed doesn't.
            found = encoder.encode([w if w[0] == "\n" else w[1:] for w in words], num_threads=1)
            found = [ids[1:] if w[0] == "\n" else ids or [blank] for w, ids in zip(words, found)]
            ids = np.fromiter(chain.from_iterable(found), np.int64)
            counts[:] += np.bincount(ids, np.repeat(list(words.values()), list(map(len, found))), len(counts))
            words.clear()

        for batch in batches:
            for text in batch["text"]:
                words.update(PRE_TOKEN.findall(" " + text))
                if len(words) > COUNTED:
                    add()
        if words:
            add()
        yield pd.DataFrame({"id": np.flatnonzero(counts), "n": counts[counts > 0].astype(np.int64)})

    counted = texts.select("text").where(F.length("text") > 0).mapInPandas(count_ids, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    share = np.zeros(model.get_piece_size())
    for row in counted.collect():  # one row for each piece of the vocabulary at most
        share[row["id"]] = row["n"]
    rank = np.array([min(-model.get_score(i), len(share)) for i in range(len(share))])
    prior = 1 / (rank + 10)
    return np.log(share / max(share.sum(), 1) + prior / prior.sum()) - np.log(2)


def encoded(text: Column, model_file: str, scores: np.ndarray, n: int = 2) -> Column:
    """``ids`` of the best segmentation, ``others`` with those of the next best, the ``scores`` of all, best first.

    There are ``n`` of them, or all if a text has fewer.  ``restored`` tells whether ``ids`` decode to the text.
    Null and empty texts have no ids and no scores.
    """
    with open(model_file, "rb") as file:
        content = file.read()
    values = scores.astype(np.float64).tobytes()

    @F.pandas_udf(ENCODED + ", restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = pieces_of(content, values)
        for texts in batches:
            # The ids take more room than the texts, so they go back to Spark a few texts at a time.
            for at in range(0, len(texts), BATCH):
                part, rows = [t or "" for t in texts.iloc[at : at + BATCH]], []
                for (paths, worth), t in zip(pieces.best_paths(part, n), part):
                    ids = paths[0] if paths else np.zeros(0, np.int32)
                    rows.append((ids, paths[1:], worth, pieces.decode(ids.tolist()) == t))
                yield pd.DataFrame(rows, columns=["ids", "others", "scores", "restored"])

    return encode(text)


def encode_documents(docs: DataFrame, model_file: str, n: int = 2) -> DataFrame:
    """``doc_id``, number of tokens, ids and scores of the ``n`` best segmentations of each row."""
    rows = docs.select("doc_id", encoded(F.col("text"), model_file, piece_scores(docs, model_file), n).alias("e"))
    return rows.select("doc_id", F.size("e.ids").cast("long").alias("n_tokens"), "e.*")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of the 32k-piece model in ``TOKENIZER_DIR``."""
    return encode_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
