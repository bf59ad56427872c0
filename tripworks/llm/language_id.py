"""Language identification by a small convolutional network over the bytes of fixed-length windows.

Filters of several widths slide over each window; the largest response of every
filter feeds a softmax over the languages.  A document's prediction is the mean
of the class probabilities over all its windows.  One further class stands for text in
no language, such as numbers, signs or random characters; it is learned from made noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripworks.llm.text_arrays import text_slices
from tripworks.llm.text_columns import with_text_columns

#: Bytes of a window; the last window of a text is filled up with zero bytes.
WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows that a language with few texts gives at least, as far as its texts differ.
FEWEST = 200
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    languages: list[str]
    taps: list[np.ndarray]  # for each width: (width, 256, FILTERS), the response to each byte at each place
    bias: np.ndarray
    weights: np.ndarray  # (all filters, languages)
    offset: np.ndarray

    def features(self, windows: np.ndarray, with_places: bool = False):
        """Largest response of each filter in each window, and where it begins."""
        n, length = windows.shape
        pooled, places = [], []
        for width, taps in zip(WIDTHS, self.taps):
            response = taps[0].take(windows[:, :length - width + 1], axis=0)
            for k in range(1, width):
                response += taps[k].take(windows[:, k:length - width + 1 + k], axis=0)
            if with_places:
                places.append(response.argmax(axis=1))
            pooled.append(response.max(axis=1))
        out = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
        return (out, places) if with_places else out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.features(windows) @ self.weights + self.offset)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _as_windows(data: np.ndarray, length: int = WINDOW) -> np.ndarray:
    """Consecutive windows over the bytes; none for no bytes."""
    rows = np.zeros(-(-len(data) // length) * length, np.uint8)
    rows[:len(data)] = data
    return rows.reshape(-1, length)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 500, batch: int = 128, seed: int = 3) -> ByteNetwork:
    """Fit the network to labelled windows (labels are positions in `languages`); each language weighs the same."""
    rng = np.random.default_rng(seed)
    filters = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS], np.zeros(filters, np.float32),
                      rng.normal(0, 0.1, (filters, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    parameters = [*net.taps, net.bias, net.weights, net.offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    share = 1.0 / np.maximum(1, np.bincount(labels, minlength=len(languages)))[labels]
    share /= share.sum()
    for step in range(1, steps + 1):
        rows = rng.choice(len(labels), batch, p=share)
        seen = windows[rows]
        hidden, places = net.features(seen, with_places=True)
        error = _softmax(hidden @ net.weights + net.offset)
        error[np.arange(batch), labels[rows]] -= 1
        error /= batch
        back = (error @ net.weights.T) * (hidden > 0)
        gradients = []
        for k, width in enumerate(WIDTHS):
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            taps = np.zeros_like(net.taps[k])
            for tap in range(width):
                np.add.at(taps[tap], (np.take_along_axis(seen, places[k] + tap, axis=1), np.arange(FILTERS)), own)
            gradients.append(taps)
        gradients += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
        for p, g, (mean, square) in zip(parameters, gradients, moments):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            p -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def _noise(rng: np.random.Generator, n: int) -> np.ndarray:
    """Windows without language: digits and signs or any characters at random, half of them in runs and patterns that repeat, with stray letters."""
    printable = np.arange(0x20, 0x7F)
    letters = printable[[chr(c).isalpha() for c in printable]]
    signs = np.setdiff1d(printable, letters)
    made = np.empty((n, WINDOW), np.uint8)
    for k in range(n):
        pool = rng.choice(signs, rng.integers(1, len(signs))) if k % 2 else np.append(printable, [0x20] * rng.integers(0, 20))
        drawn = rng.choice(pool, WINDOW)
        if k % 4 > 1:
            drawn = np.resize(np.repeat(drawn[:rng.integers(1, 20)], rng.integers(1, 5)), WINDOW)
        made[k] = np.where(rng.random(WINDOW) < 0.01, rng.choice(letters, WINDOW), drawn)
    return made


def _with_noise(windows: np.ndarray, labels: np.ndarray, none: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Add noise under the label `none`, and copies of the windows that are partly noise and keep their label.

    A quarter of all windows is cut short, so that a short text doesn't count as noise for the little it shows.
    """
    rng = np.random.default_rng(seed)
    made = _noise(rng, len(windows) // 2 + 1000)
    mixed = rng.choice(len(windows), len(windows) // 2)
    at, start, length = np.arange(WINDOW), rng.integers(0, WINDOW, (len(mixed), 1)), rng.integers(0, WINDOW * 2 // 3, (len(mixed), 1))
    part = np.where((at - start) % WINDOW < length, made[:len(mixed)], windows[mixed])
    joined, names = np.concatenate([windows, part, made]), np.concatenate([labels, labels[mixed], np.full(len(made), none)])
    ends = np.where(rng.random(len(joined)) < 0.25, rng.integers(12, WINDOW, len(joined)), WINDOW)
    return np.where(at < ends[:, None], joined, 0).astype(np.uint8), names


def _draws(texts: dict[str, int], room: int) -> list[tuple[str, int, float]]:
    """For each language, given its number of texts: the windows to cut from a text, and the share of texts to cut.

    The room is dealt out evenly; what a rare language leaves goes to the more common ones.
    """
    draws = []
    for k, (lang, n) in enumerate(sorted(texts.items(), key=lambda item: (item[1], item[0]))):
        parts = max(2, -(-FEWEST // max(1, n)))
        taken = min(n * parts, room / (len(texts) - k))
        draws.append((lang, parts, taken / (n * parts)))
        room -= taken
    return draws


def fit_languages(labelled: DataFrame, max_windows: int = 12_000) -> ByteNetwork | None:
    """Train on the columns text and lang of `labelled`.

    Fits on a bounded sample: at most `max_windows` windows reach the driver, from texts drawn by a hash with a
    separate share for each language, so that rare languages are learned in tables of any size.  A text gives two
    windows, cut at hashed places, and more where a language has few texts.  Equal texts count once.  Rows without
    a language or without a letter are ignored, and so are windows with few letters, which show no language
    whatever their label; with none left the result is None.
    """
    known = labelled.select("text", "lang").where((F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}"))
    texts = {row.lang: max(1, row.n) for row in known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not texts:
        return None
    draws = labelled.sparkSession.createDataFrame(_draws(texts, 0.9 * max_windows), "lang string, parts int, share double")
    place = F.pmod(F.xxhash64("text", "part"), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int")
    drawn = (known.join(F.broadcast(draws), "lang").where(F.pmod(F.xxhash64("text", F.lit("drawn")), F.lit(1 << 40)) < F.col("share") * (1 << 40))
             .select("text", "lang", F.explode(F.sequence(F.lit(1), "parts")).alias("part"))
             .select("lang", F.substring("text", place + 1, F.lit(WINDOW)).alias("window"))
             .where(8 * F.length(F.regexp_replace("window", r"\P{L}+", "")) >= F.length("window")).distinct()
             .orderBy(F.xxhash64("window"), "lang").limit(max_windows).collect())
    if not drawn:
        return None
    languages = sorted({row.lang for row in drawn} | {UNDETERMINED})
    windows = np.concatenate([_as_windows(np.frombuffer(row.window.encode()[:WINDOW], np.uint8)) for row in drawn])
    labels = np.array([languages.index(row.lang) for row in drawn])
    return train_network(*_with_noise(windows, labels, languages.index(UNDETERMINED)), languages)


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add lang_pred, the likeliest language of each text, score, the network's probability of it, and noise.

    noise is true if the network takes a text for noise rather than for all languages together.  All other columns of docs stay;
    older columns with these three names are replaced.  A null text, one without any letter, and every text without a
    network are `und` with score 0; the first two are noise as well.
    """
    none = network.languages.index(UNDETERMINED) if network else 0

    def predict(texts: pa.Array) -> list[pa.Array]:
        best, sure, noise = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts), bool)
        for row, data, offsets in text_slices(texts, 1 << 16):
            cuts = [_as_windows(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            counts = np.array([len(x) for x in cuts])
            if not counts.sum():
                continue
            joined = np.concatenate(cuts)
            # A few windows at a time, so that the filter responses stay in the processor's cache.
            chances = np.concatenate([network.probabilities(joined[k:k + 64]) for k in range(0, len(joined), 64)])
            some = np.flatnonzero(counts)
            means = np.add.reduceat(chances, (np.cumsum(counts) - counts)[some], axis=0) / counts[some, None]
            noise[row + some] = means[:, none] > 0.5
            means[:, none] = -1
            best[row + some], sure[row + some] = means.argmax(axis=1), means.max(axis=1)
        return [pa.array(network.languages).take(pa.array(best)), pa.array(sure.clip(0, 1)), pa.array(noise)]

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "noise": ~letters})
    return with_text_columns(docs, predict, "lang_pred string, score double, noise boolean").withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNDETERMINED), "score": F.when(letters, F.col("score")).otherwise(0.0), "noise": F.col("noise") | ~letters})
