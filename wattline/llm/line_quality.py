"""Quality of documents by labelling their lines.

A linear-chain conditional random field reads a text as a sequence of lines and marks each one as
content or boilerplate.  Neighbouring lines support each other, so one odd line in an article stays
content and one plain line between menus does not.  The share of words in content lines decides
whether the document stays.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.text import labelled_sample, table, utf8

SYMBOLS = b"#*$%&|<>"
UPPER, DIGITS, MARKS = bytes(range(65, 91)), bytes(range(48, 58)), b"!?.,;:()[]{}=/\\_-+~@^\"'"
N_FEATURES = 11
#: So many texts are judged at a time, since the features of their lines take more room than the texts.
TEXTS = 2000

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double"
)


def line_features(line: bytes, words: list[bytes], seen: bool) -> list[float]:
    """What a line looks like, in any language: shares of symbols, capitals, digits, marks and repeats."""
    size, n = len(line), len(words)
    share = lambda chars: (size - len(line.translate(None, chars))) / size
    following = sum(map(bytes.__eq__, words, words[1:])) / n
    return [
        1.0, min(1.0, 5 * share(SYMBOLS)), min(1.0, 2 * share(UPPER)), min(1.0, 4 * share(DIGITS)), min(1.0, 5 * share(MARKS)),
        1 - len(set(words)) / n, following, min(1.0, log(1 + n) / 6), min(1.0, size / n / 20),
        float(line.rstrip()[-1:] in (b".", b"!", b"?", b":")), float(seen),
    ]


def described_lines(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and word count of each line that has a word, and how many equal an earlier line."""
    rows, counts, seen, repeats = [], [], set(), 0
    for line in utf8(text).split(b"\n"):
        if words := line.split():
            again = line in seen
            seen.add(line)
            repeats += again
            rows.append(line_features(line, words, again))
            counts.append(len(words))
    return np.array(rows).reshape(-1, N_FEATURES), np.array(counts, np.int64), repeats


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    if len(words) < 4:
        return 0
    ids = {word: i for i, word in enumerate(dict.fromkeys(words))}
    w = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    pairs = np.unique(w[:-1] * len(ids) + w[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(ids) + w[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in sequences])
    out = np.zeros((len(sequences), lengths.max(), sequences[0].shape[1]))
    for row, s in zip(out, sequences):
        row[: len(s)] = s
    return out, lengths


def fit_field(sequences: list[np.ndarray], labels: list[int], rounds: int = 100, penalty: float = 1e-3, lines: int = 60) -> np.ndarray:
    """Weights of the field by gradient ascent on the conditional likelihood.

    Every line of a training text carries the label of its text.  Texts of more than ``lines`` lines serve in
    stretches of that many, which together weigh as much as any other text.  Returns ``N_FEATURES`` weights for "content"
    followed by the 2 x 2 transition scores; all zero, which calls everything content, if either label is missing.
    """
    parts = [(s[at : at + lines], y, lines / (len(s) + -len(s) % lines)) for s, y in zip(sequences, labels) for at in range(0, len(s), lines)]
    theta = np.zeros(N_FEATURES + 4)
    if len({y for _, y, _ in parts}) < 2:
        return theta
    x, lengths = _padded([s for s, _, _ in parts])
    y, part = np.array([y for _, y, _ in parts]), np.array([p for _, _, p in parts])
    n, steps = x.shape[:2]
    inside = np.arange(steps) < lengths[:, None]
    weight = part * np.where(y == 1, 0.5 / part[y == 1].sum(), 0.5 / part[y == 0].sum())
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (y, y), weight * (lengths - 1))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        moves = theta[N_FEATURES:].reshape(2, 2)
        emit = np.stack([np.zeros((n, steps)), x @ theta[:N_FEATURES]], 2)
        ahead, back = np.empty_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, steps):
            step = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + emit[:, t]
            ahead[:, t] = np.where(inside[:, t, None], step, ahead[:, t - 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        expected = np.zeros((2, 2))
        for t in range(steps - 2, -1, -1):
            later = emit[:, t + 1] + back[:, t + 1]
            both = np.exp(ahead[:, t, :, None] + moves + later[:, None] - total[:, None, None])
            expected += (both * (weight * inside[:, t + 1])[:, None, None]).sum(0)
            back[:, t] = np.where(inside[:, t + 1, None], np.logaddexp(moves[:, 0] + later[:, :1], moves[:, 1] + later[:, 1:]), 0)
        content = np.exp(ahead[..., 1] + back[..., 1] - total[:, None]) * inside
        rest = (y[:, None] * inside - content) * weight[:, None]
        slope = np.concatenate([np.einsum("nt,ntf->f", rest, x), (seen_moves - expected).ravel()]) - penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return theta


def best_labels(sequences: list[np.ndarray], theta: np.ndarray) -> list[np.ndarray]:
    """The likeliest labels of each sequence (Viterbi), 1 for content; equal scores count as content."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    lengths = np.array([len(sequences[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    emit = (np.concatenate([sequences[i] for i in order]) if order else np.zeros((0, N_FEATURES))) @ theta[:N_FEATURES]
    moves = theta[N_FEATURES:].reshape(2, 2)
    came = np.zeros((len(emit), 2), np.int8)
    score = np.zeros((len(order), 2))
    for t in range(lengths[0] if order else 0):
        n = int(np.searchsorted(-lengths, -t))  # sequences longer than t come first
        at = starts[:n] + t
        if t:
            ways = score[:n, :, None] + moves
            came[at] = ways[:, 1] >= ways[:, 0]
            score[:n] = ways.max(1)
        score[:n, 1] += emit[at]
    labels = np.zeros(len(emit), np.int8)
    for t in range((lengths[0] if order else 0) - 1, -1, -1):
        n = int(np.searchsorted(-lengths, -t))
        last = lengths[:n] == t + 1
        at = starts[:n] + t
        labels[at] = np.where(last, score[:n, 1] >= score[:n, 0], came[np.minimum(at + 1, len(emit) - 1), labels[np.minimum(at + 1, len(emit) - 1)]])
    out: list[np.ndarray] = [labels[:0]] * len(order)
    for k, i in enumerate(order):
        out[i] = labels[starts[k] : starts[k + 1]]
    return out


def judge(texts: list[str | None], theta: np.ndarray, min_share: float = 0.5) -> pd.DataFrame:
    """Counts and verdict of each text, in the columns of ``RESULT``."""
    described = [described_lines(t) for t in texts]
    rows = []
    for text, (_, counts, dup_lines), labels in zip(texts, described, best_labels([d[0] for d in described], theta)):
        raw = utf8(text)
        words = raw.split()
        joined = b"".join(words)
        repeats = repeated_words(words)
        failed = len(words) < 50 or 100 * repeats > 50 * len(words)
        share = float(counts @ labels / counts.sum()) if len(counts) else 0.0
        continued = len(joined) - len(joined.translate(None, bytes(range(0x80, 0xC0))))
        rows.append((
            len(words), len(joined) - continued, len(raw) - len(raw.translate(None, SYMBOLS)), dup_lines, repeats,
            failed, not failed and share >= min_share, share,
        ))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])


def line_judge(docs: DataFrame, labels: DataFrame, per_class: int = 500) -> Callable:
    """A column function from text to the struct ``RESULT``, fitted on a bounded sample of labelled texts."""
    described = F.pandas_udf(lambda text: pd.Series([described_lines(t)[0].tobytes() for t in text]), "binary")
    found, marks = labelled_sample(docs, labels, "quality", per_class, described("text"))
    theta = fit_field([np.frombuffer(d).reshape(-1, N_FEATURES) for d in found], marks)

    @F.pandas_udf(RESULT)
    def judged(text: pd.Series) -> pd.DataFrame:
        return pd.concat([judge(text.iloc[at : at + TEXTS].tolist(), theta) for at in range(0, max(1, len(text)), TEXTS)], ignore_index=True)

    return judged


def keep_content(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text is long enough, not repetitive, and mostly content lines.

    Null and empty texts have no words and go.  Repeated rows share one verdict.  All columns stay.
    """
    judged = line_judge(docs, labels)
    return docs.where(judged(docs["text"])["kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, the base rules' verdict and the line labelling's."""
    docs = table(spark, folder, "documents")
    judged = line_judge(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", judged("text").alias("v")).select("doc_id", "v.*")
