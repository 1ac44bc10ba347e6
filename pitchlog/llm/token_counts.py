"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at each
character of a word; dynamic programming keeps the best score and the number
of pieces that reach it. Ties go to the longest last piece, unknown characters
score ten below the worst piece, and a run of them is one token: the rules of
the ``tokenizers`` library's Unigram model. Pieces do not cross white space,
so the count of a text is the sum over its words and each distinct word is
counted once per worker while it is remembered.

Defined results: a null or blank text has no tokens; repeated rows are counted
alike; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
MEMORY = 1_000_000


class UnigramCounter:
    """Counts the pieces of a word's best segmentation under (piece, score) pairs."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in reversed(vocabulary):
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.memory: dict[bytes, int] = {}

    def count(self, word: str) -> int:
        size = len(word)
        best, pieces, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, match in self.automaton.iter(word) if len(self.automaton) else ():
            matches[last + 1].append(match)
        for end in range(1, size + 1):
            top, start, single = -math.inf, -1, False
            for length, score in sorted(matches[end], reverse=True):
                value = best[end - length] + score
                single |= length == 1
                if value > top:
                    top, start = value, end - length
            known = True
            if not single and best[end - 1] + self.unknown > top:
                top, start, known = best[end - 1] + self.unknown, end - 1, False
            best[end], unknown[end] = top, not known
            pieces[end] = pieces[start] + (known or not unknown[start])
        return pieces[size]

    def count_text(self, text: str) -> int:
        """Tokens of all words of the text, each with the word-start mark before it."""
        words, memory = text.encode("utf-8", "replace").split(), self.memory
        try:
            return sum(map(memory.__getitem__, words))
        except KeyError:
            if len(memory) > MEMORY:
                memory.clear()
            for word in words:
                if word not in memory:
                    memory[word] = self.count(WORD_START + word.decode())
            return sum(map(memory.__getitem__, words))


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece file, scored by Zipf's law from their rank in it."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (r + 1) for r in range(len(ids))))
    return [(model.id_to_piece(i), -math.log(r + 1) - total) for r, i in enumerate(ids)]


_COUNTERS: dict[str, UnigramCounter] = {}


def _count(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _COUNTERS:
            _COUNTERS[path] = UnigramCounter(ranked_vocabulary(path))
        count = _COUNTERS[path].count_text
        for batch in batches:
            n = [count(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens) for every document (doc_id, text)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = documents.selectExpr("cast(doc_id as bigint) as doc_id", "text")
    return rows.mapInArrow(_count(path), "doc_id long, n_tokens long")


def token_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"))
