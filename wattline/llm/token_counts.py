"""Token counts of a SentencePiece BPE model, mostly without running it.

No piece of the model continues past a word's end, so a text's merges fall apart by pre-token: a run
of blanks with the characters up to the next blank.  Which vocabulary strings encode alone as one
token is settled once, before the job starts.  Pre-tokens among them count 1; the library merges only
the others, each distinct one once per task as long as the memory bound allows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wattline.llm.text import table

BLANK = "\N{LOWER ONE EIGHTH BLOCK}"
#: Pre-tokens longer than this many characters are encoded but not remembered.
REMEMBERED_CHARS, REMEMBERED = 64, 1_000_000
#: So many texts are split before their new pre-tokens are merged together.
BATCH = 200
#: Each alternative begins where no piece may continue: at a run of blanks or at a line feed.
PRE_TOKEN = re.compile("[ \N{LOWER ONE EIGHTH BLOCK}]+[^ \n\N{LOWER ONE EIGHTH BLOCK}]*|\n+[^ \n\N{LOWER ONE EIGHTH BLOCK}]*")


def load_model(content: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


def splits_at_blanks(model: SentencePieceProcessor) -> bool:
    """Whether counting by pre-token is exact for this model.

    It is if no piece holds a line feed or a blank after another character, if the model puts one blank
    before each text, and if it leaves the characters as they are.
    """
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    inner = any("\n" in p or BLANK in p.lstrip(BLANK) for p in pieces)
    probe = "  \N{LATIN SMALL LIGATURE FI}\N{FULLWIDTH LATIN CAPITAL LETTER A}  e\N{COMBINING ACUTE ACCENT}\t\n "
    return not inner and model.normalize(probe) == BLANK + probe.replace(" ", BLANK)


def whole_tokens(model: SentencePieceProcessor) -> dict[str, int]:
    """The pre-tokens, with plain blanks, that the model encodes as exactly one token."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    words = [p[1:].replace(BLANK, " ") for p in pieces if p.startswith(BLANK) and len(p) > 1]
    return {" " + w: 1 for w, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1}


def counter(model: SentencePieceProcessor, known: dict[str, int]) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each text as ``len(model.encode(text))`` does."""
    counts = dict(known)

    def merge(pre_tokens: list[str]) -> dict[str, int]:
        # The model puts a blank before each text.  A pre-token brings its own, but one at a line feed doesn't.
        ids = model.encode([p if p[0] == "\n" else p[1:] for p in pre_tokens], num_threads=1)
        return {p: len(i) - (p[0] == "\n") if len(p) > 1 or p == "\n" else 1 for p, i in zip(pre_tokens, ids)}

    def count(texts: list[str]) -> list[int]:
        if len(counts) > len(known) + REMEMBERED:
            counts.clear()
            counts.update(known)
        found = [PRE_TOKEN.findall(" " + t) if t else [] for t in texts]
        merged = merge(list(set().union(*found) - counts.keys()))
        counts.update((p, n) for p, n in merged.items() if len(p) <= REMEMBERED_CHARS)
        if all(len(p) <= REMEMBERED_CHARS for p in merged):
            return [sum(map(counts.__getitem__, f)) for f in found]
        return [sum(counts[p] if p in counts else merged[p] for p in f) for f in found]

    return count


def token_count(model_file: str) -> Callable:
    """A column function from text to its number of tokens; 0 for null and empty texts."""
    with open(model_file, "rb") as file:
        content = file.read()
    model = load_model(content)
    if not splits_at_blanks(model):
        raise ValueError(f"{model_file}: its pieces or its normalization reach across blanks")
    known = frozenset(whole_tokens(model))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(load_model(content), dict.fromkeys(known, 1))
        for texts in map(pd.Series.tolist, batches):
            parts = (texts[i : i + BATCH] for i in range(0, len(texts), BATCH))
            yield pd.Series([n for part in parts for n in count(part)], dtype="int64")

    return counted


def with_token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, length in bytes and tokens, and whether a text has more than ``limit`` tokens, row by row."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), token_count(model_file)("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the 32k-piece model in ``TOKENIZER_DIR``."""
    return with_token_counts(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
