"""Toxicity scores of texts whose toxic words may be disguised.

Writers hide words behind look-alike digits and signs, repeated letters or letters
set apart.  A noisy-channel decoder restores them: each odd token becomes a lattice
of possible characters, and Viterbi search takes the path that a character trigram
model of the corpus finds likeliest.  The restored words are then scored by the words,
beginnings and endings that labelled texts show to be toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripworks.llm.text_arrays import text_slices
from tripworks.llm.text_columns import with_text_columns
from tripworks.operators.enrich import broadcast_if_small
from tripworks.session import checkpoint_root

#: What a sign or digit may stand for inside a word.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Costs (negative log probabilities) of a writer's tricks, on top of the character model's.
SWAP_COST, REPEAT_COST, GAP_COST = 1.0, 0.5, 0.5
#: Character classes of the model: 0 between words, 1 to 26 the letters a to z, 27 other letters, 28 anything else.
CLASSES = 29
AFFIXES = (4, 5, 6)

_SIGNS = "".join(map(re.escape, LOOKALIKES))
#: Four or more single letters or look-alikes set apart; punctuation may follow.
_SPACED = re.compile(rf"(?<![^\W_])(?:[^\W\d_]|[{_SIGNS}])(?:[ ._*-](?:[^\W\d_]|[{_SIGNS}])){{3,}}(?![^\W_])")
#: Look-alikes beside a letter, or a letter three times.
_ODD = re.compile(rf"[^\W\d_][{_SIGNS}]|[{_SIGNS}][^\W\d_]|([^\W\d_])\1\1")
#: Punctuation around a word that stands for no letter; an exclamation mark does only before or within a word.
_BEFORE, _AFTER = ".,;:?\"'()[]{}<>*#%&-_…«»„“”", ".,;:?!\"'()[]{}<>*#%&-_…«»„“”"
_EDGE = " \t\r\n.,;:!?\"'()[]{}<>*#%&$-_…«»„“”"
_KNOWN_WORDS = 500_000
#: Characters that the decoder takes at once.
_PIECE = 200
_LETTER = re.compile(r"[^\W\d_]")
_GAPS = re.compile(r"[._*-]+")
#: Runs in scripts that set no spaces between words: Thai to Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]{2,}")


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 28, np.uint8)
    classes[[0x20, *range(0x09, 0x0E)]] = 0
    for letter in range(26):
        classes[[65 + letter, 97 + letter]] = letter + 1
    classes[0x80:0xC0] = 255  # further bytes of a character
    classes[0xC3:0xE0] = 27
    return classes


_CLASSES = _byte_classes()


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each three character classes follow each other in all texts; 29**3 sums reach the driver at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for _, data, _ in text_slices(batch.column(0)):
                classes = _CLASSES[data]
                classes = classes[classes != 255].astype(np.int32)
                if len(classes) > 2:
                    totals += np.bincount((classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:], minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(totals[seen])], ["three", "n"])

    counts = np.zeros(CLASSES**3)
    for three, n in docs.select("text").mapInArrow(count, "three int, n long").groupBy("three").agg(F.sum("n")).collect():
        counts[three] = n
    return counts.reshape(CLASSES, CLASSES, CLASSES)


def _class_of(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - 96
    return 0 if character.isspace() else 27 if character.isalpha() else 28


class Restorer:
    """Restores disguised words under a character model."""

    def __init__(self, counts: np.ndarray):
        # Rare contexts lean on the shorter context, and that on the single character.
        one = counts.sum(axis=(0, 1)) + 1.0
        one /= one.sum()
        two = (counts.sum(axis=0) + 5 * one) / (counts.sum(axis=(0, 2))[:, None] + 5)
        three = (counts + 5 * two[None]) / (counts.sum(axis=2, keepdims=True) + 5)
        self._cost = (-np.log(three)).tolist()

    def restore(self, token: str) -> str:
        """The likeliest intended text of a token or of a run of single letters."""
        # A state is the last two classes and the last character; each keeps its cheapest path.
        states = {(0, 0, ""): (0.0, "")}
        for at, character in enumerate(token):
            choices = [(character, 0.0)] + [(c, SWAP_COST) for c in LOOKALIKES.get(character, "")]
            gap = 0 < at < len(token) - 1 and character in " ._*-"
            if gap:
                choices = [(" ", 0.0), ("", GAP_COST)]
            after: dict = {}
            for (a, b, last), (cost, path) in states.items():
                options = choices + [("", REPEAT_COST)] if last and any(c == last for c, _ in choices) else choices
                for c, extra in options:
                    if c:
                        new = _class_of(c)
                        state, total = (b, new, c), cost + extra + self._cost[a][b][new]
                    else:
                        state, total = (a, b, last), cost + extra
                    if state not in after or total < after[state][0]:
                        after[state] = (total, path + c)
            states = after
        return min((cost + self._cost[a][b][0], path) for (a, b, _), (cost, path) in states.items())[1]


def _pieces(text: str) -> Iterator[str]:
    """The whole text in consecutive pieces, cut at the last gap that fits, or within a word that is longer than a piece."""
    start = 0
    while len(text) - start > _PIECE:
        gap = max(text.rfind(c, start + 1, start + _PIECE) for c in " ._*-")
        end = gap if gap > start else start + _PIECE
        yield text[start:end]
        start = end
    yield text[start:]


def _features(word: str) -> list[str]:
    """The word itself, its beginnings and its endings."""
    return [word, *(word[:n] + "*" for n in AFFIXES if len(word) > n), *("*" + word[-n:] for n in AFFIXES if len(word) > n)]


@dataclass
class ToxicityModel:
    counts: np.ndarray
    #: Number of each feature, and its weight in the log odds of a toxic text.
    numbers: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    offset: float = -30.0


class _Reader:
    """The restored words of texts and their features; a token is decoded once."""

    def __init__(self, model: ToxicityModel):
        self._restorer = Restorer(model.counts)
        self._numbers = model.numbers
        self._seen: dict[str, tuple[int, ...]] = {}

    def words(self, token: str) -> list[str]:
        """The words of a token: as written, those that signs join, and both restored where they are odd."""
        parts = _GAPS.sub(" ", token).split()
        found = [token, *parts]
        for odd in filter(_ODD.search, dict.fromkeys(x.lstrip(_BEFORE).rstrip(_AFTER) for x in found)):
            found += [word for piece in _pieces(odd) for word in self._restorer.restore(piece.strip("._*-")).split()]
        for run in _UNSPACED.findall(token):
            found += [run[k:k + n] for n in (2, 3, 4) for k in range(len(run) - n + 1)]
        return [part for part in dict.fromkeys(x.strip(_EDGE) for x in found) if part]

    def tokens(self, text: str) -> set[str]:
        text = text.lower()
        tokens = set(text.split())
        for run in filter(_LETTER.search, _SPACED.findall(text)):
            tokens.update(word for piece in _pieces(run) for word in self._restorer.restore(piece.strip(" ._*-")).split())
        return tokens

    def features(self, text: str) -> list[int]:
        """Numbers of the model's features in a text."""
        tokens = self.tokens(text)
        if len(self._seen) > _KNOWN_WORDS:
            self._seen.clear()
        for token in filterfalse(self._seen.__contains__, tokens):
            self._seen[token] = tuple(self._numbers[f] for word in self.words(token) for f in _features(word) if f in self._numbers)
        return sorted({k for numbers in filter(None, map(self._seen.__getitem__, tokens)) for k in numbers})


def _fit_weights(found: list[list[int]], toxic: np.ndarray, features: int, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on the features present in each text, with a mild pull towards zero."""
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    columns = np.fromiter((k for x in found for k in x), np.int64, len(rows))
    weights, offset = np.zeros(features + 1), math.log((toxic.mean() + 1e-3) / (1 - toxic.mean() + 1e-3))
    weights[-1] = offset
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds = np.bincount(rows, weights[columns], len(found)) + weights[-1]
        error = 1 / (1 + np.exp(-odds.clip(-30, 30))) - toxic
        gradient = np.append(np.bincount(columns, error[rows], features) + 0.05 * weights[:-1], error.sum())
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def labelled_texts(docs: DataFrame, labels: DataFrame, max_texts: int = 40_000) -> DataFrame:
    """The columns text and toxic of about `max_texts` labelled documents, drawn by a hash of doc_id and written once.

    The labels are drawn before they meet the texts, so that only a bounded table is broadcast and no text is shuffled.
    """
    checkpoint_root(docs.sparkSession)
    labels = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    share = min(1.0, max_texts / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) <= int(1_000_003 * share))
    return docs.select("doc_id", "text").join(broadcast_if_small(drawn, 2 * max_texts), "doc_id").select("text", "toxic").checkpoint()


def fit_toxicity(docs: DataFrame, labelled: DataFrame, max_texts: int = 40_000, max_features: int = 20_000) -> ToxicityModel:
    """Learn the character model from all texts of docs, and toxic words from the columns text and toxic of `labelled`.

    The words come from a bounded sample: about `max_texts` labelled texts by a hash of the text, and of them the
    `max_features` features that speak most clearly for toxic texts.  Without toxic labels every score is
    close to 0.
    """
    model = ToxicityModel(character_counts(docs))
    labelled = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"))
    total = labelled.count()
    if total > max_texts:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < int(1_000_003 * max_texts / total))
    texts, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic:
        return model
    base = toxic / texts

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = sorted({f for token in reader.tokens(text) for word in reader.words(token) for f in _features(word)})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([label] * len(found), pa.int32())], ["feature", "toxic"])

    counted = labelled.mapInArrow(features, "feature string, toxic int").groupBy("feature").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("bad > 1")
    # Evidence: how much likelier the counts are with the feature's own share than with the share of all texts.
    share = F.col("bad") / F.col("n")
    evidence = F.col("bad") * F.log(share / base) + F.when(share < 1, (F.col("n") - F.col("bad")) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    kept = counted.where((share > 2 * base / (1 + base)) & (evidence > 3)).orderBy(F.desc(evidence), "feature").limit(max_features).collect()
    model.numbers = {row.feature: k for k, row in enumerate(kept)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([reader.features(text) for text in batch.column(0).to_pylist()], pa.list_(pa.int32())), batch.column(1)], ["found", "toxic"])

    rows = labelled.mapInArrow(present, "found array<int>, toxic int").collect()
    model.weights, model.offset = _fit_weights([row.found for row in rows], np.array([row.toxic for row in rows], float), len(kept))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score: how likely the text is toxic, from 0 to 1.

    The whole text counts.  A null or empty text scores as one without toxic words.  All other columns stay; an
    older column named score is replaced.
    """
    def score(texts: pa.Array) -> list[pa.Array]:
        reader = readers[0] if readers else readers.append(_Reader(model)) or readers[0]
        odds = np.array([model.weights[reader.features(text.as_py() or "")].sum() + model.offset for text in texts])
        return [pa.array(1 / (1 + np.exp(-odds.clip(-500, 500))))]

    readers: list[_Reader] = []
    return with_text_columns(docs, score, "score double")
