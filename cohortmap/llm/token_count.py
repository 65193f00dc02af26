"""Token counts under a unigram vocabulary, without building the tokens.

Every blank of a text becomes ``▁``, and another one leads it. The text is cut before blanks
and around white space that no longer piece holds. An Aho-Corasick automaton lists every vocabulary piece inside a word, and a
dynamic programme over its end positions carries only the best score and the
number of pieces. Ties go to the earliest start, and characters no piece covers
cost one token per byte, as unigram tokenizers with byte fallback do.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmap.llm.common import rows, worker_value

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
WHITE = "\t\n\v\f\r\x85\xa0\u2028\u2029\u3000"


def read_pieces(path: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece file, without control, unknown and byte pieces.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class Counter:
    """Counts pieces of words; remembers up to ``remember`` words."""

    def __init__(self, pieces: list[tuple[str, float]], remember: int = 500_000):
        longer = {c for piece, _ in pieces if len(piece) > 1 for c in piece}
        apart = "".join(c for c in WHITE if c not in longer)
        # Blanks with the word they lead, blanks alone, or one character that stands apart.
        self.chunk = re.compile(rf"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+|[{apart}]" if apart else rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.remember = remember
        self.known: dict[str, tuple[int, float]] = {}

    def word(self, word: str) -> tuple[int, float]:
        """Number of pieces and score of the best segmentation of one word."""
        size = len(word)
        score: list[float | None] = [0.0] + [None] * size
        count = [0] * (size + 1)
        at = 0
        single = False

        def close(end: int) -> None:
            # A character that no single piece covers may stand as bytes; it comes last, so it loses ties.
            if not single:
                other = score[end - 1] + self.unknown
                if score[end] is None or other > score[end]:
                    score[end] = other
                    count[end] = count[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass"))

        for last, (length, value) in self.automaton.iter(word):
            while at < last:
                close(at + 1)
                at, single = at + 1, False
            start = last + 1 - length
            single |= length == 1
            other = score[start] + value
            if score[last + 1] is None or other > score[last + 1]:
                score[last + 1], count[last + 1] = other, count[start] + 1
        while at < size:
            close(at + 1)
            at, single = at + 1, False
        return count[size], score[size]

    def text(self, text: str | None) -> tuple[int, float]:
        """Number of pieces and score of a whole text."""
        known, n, total = self.known, 0, 0.0
        for w in self.chunk.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            got = known.get(w)
            if got is None:
                if len(known) >= self.remember:
                    known.clear()
                got = known[w] = self.word(w)
            n += got[0]
            total += got[1]
        return n, total


def count_tokens(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 pieces: list[tuple[str, float]] | None = None) -> DataFrame:
    """Tokens of every whole text: ``doc_id``, ``n_tokens`` and ``score`` (sum over the pieces).

    ``pieces`` defaults to :func:`read_pieces`; none of them may have a blank after
    another character. NULL and empty texts have no tokens; repeated rows are counted alike; an empty table gives none.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces or read_pieces())
    run = uuid.uuid4().hex
    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_value(run, lambda: Counter(vocabulary.value))
        for batch in batches:
            found = [counter.text(t) for (texts,) in rows(iter([batch.select(["text"])])) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([s for _, s in found], pa.float64())], ["doc_id", "n_tokens", "score"])

    return kept.mapInArrow(count, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, n_tokens long, score double")
