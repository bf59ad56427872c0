"""Credentials in texts: three fixed patterns, and a linear-chain conditional random field for the rest.

The field tags the tokens around anything that looks like a key as the begin or
inside of a secret or as outside of one.  It sees each token's shape, the words
beside it and how the file looks, and Viterbi decoding takes the likeliest tags.  It
learns from places where the patterns find secrets, so it also recognises keys of
the same make in places that the patterns miss.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripworks.llm.text_columns import with_text_columns

#: The fixed patterns by kind, in the order of kinds; `value` is the group that holds the secret, `least` its length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LEARNED = "learned"
#: Where the field looks, with the tokens beside: unbroken tokens with a digit that are long or also have a letter,
#: and what is assigned to the name of a credential.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,40}[0-9])(?:[A-Za-z0-9+/_=-]{16,}|(?=[0-9+/_=-]{0,15}[A-Za-z])[A-Za-z0-9+/_=-]{8,})")
_NAME = r"(?:pass(?:word|wd|phrase|code|key)?|pwd|passwort|secret|token|credentials?|(?:api|access|auth|private)[_-]?key)"
_NAMED = re.compile(_NAME + r"""["']?\s{0,3}(?:=>|:=|[:=])\s{0,3}["']?(?=\S)""", re.IGNORECASE | re.ASCII)
_IS_NAME = re.compile(r"[a-z0-9_-]*" + _NAME + "=?", re.IGNORECASE | re.ASCII)
#: Equals signs belong to a token only at its end.
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]+(?:={1,2}(?![A-Za-z0-9+/_=-]))?|=+|[^\sA-Za-z0-9+/_=-]+")
#: Signs that go on with a secret after its last token.
_REST = re.compile(r"""[^\s"'`,;<>()\[\]{}]*""")
_BESIDE = 2
_REACH = 60
OUTSIDE, BEGIN, INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each match of the fixed patterns that is long enough, by start and then kind."""
    found = []
    for order, (kind, (pattern, value, least)) in enumerate(PATTERNS.items()):
        for match in pattern.finditer(text):
            if match.end(value) - match.start(value) >= least:
                found.append((match.start(), order, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _shape(token: str) -> list[str]:
    """What a token looks like: kinds of characters, length and how evenly its characters are spread."""
    kinds = "".join(name for name, pattern in (("l", "[a-z]"), ("u", "[A-Z]"), ("d", "[0-9]"), ("s", "[^A-Za-z0-9]")) if re.search(pattern, token))
    counts = np.array(list(Counter(token).values())) / len(token)
    spread = -(counts * np.log2(counts)).sum()
    changes = len(re.findall(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", token))
    return [f"kinds={kinds}", f"length={min(8, len(token) // 4)}", f"spread={int(spread)}", f"changes={min(6, changes)}", f"hex={not re.search('[^0-9a-f]', token)}"]


def chains(text: str) -> Iterator[tuple[list[tuple[int, int]], list[list[str]]]]:
    """Token spans and features of each stretch around candidates; stretches that touch are one chain."""
    stretches: list[list[int]] = []
    named = {match.end() for match in _NAMED.finditer(text)}
    for start, stop in sorted([*(match.span() for match in _CANDIDATE.finditer(text)), *((at, at) for at in named)]):
        begin, end = max(0, start - _REACH), min(len(text), stop + _REACH)
        if stretches and begin <= stretches[-1][1]:
            stretches[-1][1] = max(end, stretches[-1][1])
        else:
            stretches.append([begin, end])
    if not stretches:
        return
    file = [f"lines={min(5, int(math.log2(1 + text.count(chr(10)))))}", f"many={len(stretches) > 3}"]
    for begin, end in stretches:
        spans = [match.span() for match in _TOKEN.finditer(text, begin, end)]
        tokens = [text[a:b] for a, b in spans]
        shapes = [_shape(token[:200]) for token in tokens]
        names = [bool(_IS_NAME.fullmatch(token[:200])) for token in tokens]
        features = []
        for k, shape in enumerate(shapes):
            near = [f"{step}:{'<name>' if names[k + step] else tokens[k + step][:12].lower()}" for step in range(-_BESIDE, _BESIDE + 1) if step and 0 <= k + step < len(tokens) and len(tokens[k + step]) < 16]
            features.append(["any", f"named={spans[k][0] in named}", *shape, shape[0] + shape[1], *near, *file])
        yield spans, features


@dataclass
class SecretField:
    """Weights of a linear-chain conditional random field with the tags outside, begin and inside."""

    numbers: dict[str, int]
    weights: np.ndarray  # (features, 3)
    moves: np.ndarray  # (3, 3), from one tag to the next

    def scores(self, features: list[list[str]]) -> np.ndarray:
        return np.array([self.weights[[self.numbers[f] for f in own if f in self.numbers]].sum(axis=0) for own in features])

    def decode(self, features: list[list[str]]) -> list[int]:
        """The likeliest tags, by Viterbi search."""
        scores = self.scores(features)
        best, origins = scores[0] + self.moves[OUTSIDE], []
        for own in scores[1:]:
            paths = best[:, None] + self.moves
            origins.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        tags = [int(best.argmax())]
        for origin in reversed(origins):
            tags.append(int(origin[tags[-1]]))
        return tags[::-1]


def train_field(features: list[list[list[str]]], tags: list[list[int]], steps: int = 150) -> SecretField:
    """Maximise the likelihood of the tags of all chains, with a mild pull of the weights towards zero."""
    counts = Counter(f for chain in features for own in chain for f in own)
    numbers = {f: k for k, f in enumerate(sorted(f for f, n in counts.items() if n > 2))}
    longest = max(map(len, features))
    place = np.array([(c, t, numbers[f]) for c, chain in enumerate(features) for t, own in enumerate(chain) for f in own if f in numbers])
    flat, feature = place[:, 0] * longest + place[:, 1], place[:, 2]
    here = np.array([[t < len(chain) for t in range(longest)] for chain in tags])
    gold = np.array([chain + [OUTSIDE] * (longest - len(chain)) for chain in tags])
    truth = np.eye(3)[gold] * here[..., None]
    before = np.concatenate((np.zeros((len(tags), 1), int), gold[:, :-1]), axis=1)
    true_moves = np.zeros((3, 3))
    np.add.at(true_moves, (before[here], gold[here]), 1)
    weights, moves = np.zeros((len(numbers), 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -20.0  # a secret starts with its begin
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(moves), np.zeros_like(moves)]
    for step in range(1, steps + 1):
        scores = np.stack([np.bincount(flat, weights[feature, tag], len(tags) * longest) for tag in range(3)], axis=1).reshape(len(tags), longest, 3)
        forward, back = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0] + moves[OUTSIDE]
        for t in range(1, longest):
            new = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
            forward[:, t] = np.where(here[:, t, None], new, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            new = np.logaddexp.reduce(moves + (scores[:, t + 1] + back[:, t + 1])[:, None], axis=2)
            back[:, t] = np.where(here[:, t + 1, None], new, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        chance = np.exp(forward + back - total) * here[..., None]
        pairs = np.exp(forward[:, :-1, :, None] + moves + (scores + back)[:, 1:, None] - total[..., None]) * here[:, 1:, None, None]
        expected = pairs.sum(axis=(0, 1))
        expected[OUTSIDE] += chance[:, 0].sum(axis=0)
        error = (chance - truth).reshape(-1, 3)
        gradients = [np.stack([np.bincount(feature, error[flat, tag], len(numbers)) for tag in range(3)], axis=1) + 0.1 * weights, expected - true_moves]
        for k, (p, g) in enumerate(zip((weights, moves), gradients)):
            mean, square = state[2 * k], state[2 * k + 1]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        moves[OUTSIDE, INSIDE] = -20.0
    return SecretField(numbers, weights, moves)


def _tags(text: str, spans: list[tuple[int, int]]) -> list[int]:
    """Tags of tokens by the fixed patterns: the value of a secret is marked, not the words before it."""
    values = [match.span(value) for pattern, value, least in PATTERNS.values() for match in pattern.finditer(text)
              if match.end(value) - match.start(value) >= least]
    tags = []
    for start, end in spans:
        covered = any(a <= start < b for a, b in values)
        tags.append(OUTSIDE if not covered else INSIDE if tags and tags[-1] != OUTSIDE else BEGIN)
    return tags


def with_other_shapes(features: list[list[list[str]]], tags: list[list[int]], copies: int = 4, seed: int = 7) -> tuple[list, list]:
    """Add copies of the chains in which a secret assigned to a name looks like a chosen password instead.

    People choose words with digits or joined words, while a corpus may only show keys made by machines.  Each
    copy has a counterpart without the name, in which the same words are no secret.
    """
    rng = np.random.default_rng(seed)
    letters = np.array(list("aabcdeeefghiijklmnnooprrsstttuuvwyz"))

    def password() -> str:
        words = ["".join(rng.choice(letters, rng.integers(3, 9))) for _ in range(rng.integers(1, 5))]
        words = [word.capitalize() for word in words] if rng.random() < 0.5 else words
        return str(rng.choice(["-", "_", ""])).join(words) + (str(rng.integers(10, 10_000)) if len(words) == 1 or rng.random() < 0.5 else "")

    chains_, tags_ = list(features), list(tags)
    for chain, marks in zip(features, tags):
        places = [k for k, own in enumerate(chain) if own[1] == "named=True" and marks[k] == BEGIN]
        for _ in range(copies if places else 0):
            changed = list(chain)
            for k in places:
                shape = _shape(password())
                changed[k] = [*chain[k][:2], *shape, shape[0] + shape[1], *chain[k][3 + len(shape):]]
            chains_.append(changed)
            tags_.append(marks)
            if len(places) == sum(mark == BEGIN for mark in marks):
                chains_.append([["any", "named=False", *(f for f in own[2:] if not f.endswith(":<name>"))] for own in changed])
                tags_.append([OUTSIDE] * len(marks))
    return chains_, tags_


def fit_secrets(docs: DataFrame, max_texts: int = 20_000, max_chains: int = 3_000) -> SecretField | None:
    """Train on places where the fixed patterns do or don't find a secret.

    Fits on a bounded sample: about `max_texts` texts by a hash of the text, and `max_chains` of their stretches
    around candidates.  Without candidates or without any secret the result is None.
    """
    total = docs.count()
    texts = docs.select("text").where("text IS NOT NULL")
    if total > max_texts:
        texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < int(1_000_003 * max_texts / total))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(features, _tags(text, spans)) for text in batch.column(0).to_pylist() for spans, features in chains(text) if len(spans) <= 100]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.list_(pa.list_(pa.string()))), pa.array([x for _, x in found], pa.list_(pa.int32()))], ["features", "tags"])

    rows = texts.mapInArrow(examples, "features array<array<string>>, tags array<int>").orderBy(F.xxhash64("features")).limit(max_chains).collect()
    if not any(BEGIN in row.tags for row in rows):
        return None
    return train_field(*with_other_shapes([[list(own) for own in row.features] for row in rows], [list(row.tags) for row in rows]))


def secret_spans(text: str, field: SecretField | None) -> list[tuple[str, int, int]]:
    """The patterns' spans, and those that the field adds where they have none, by start."""
    found = pattern_spans(text)
    if field is None:
        return found
    added = []
    for spans, features in chains(text):
        start = None
        tags = field.decode(features) + [OUTSIDE]
        for k, tag in enumerate(tags):
            if start is not None and tag != INSIDE:
                begin, end = spans[start][0], spans[k - 1][1]
                end += len(_REST.match(text, end).group().rstrip(".:?"))
                if not any(a < end and begin < b for _, a, b in found):
                    added.append((LEARNED, begin, end))
                start = None
            if tag == BEGIN:
                start = k
    return sorted(found + added, key=lambda span: (span[1], [*PATTERNS, LEARNED].index(span[0])))


def scan_secrets(docs: DataFrame, field: SecretField | None) -> DataFrame:
    """Add secrets: an array of (kind, start, end) of all secrets in the text, in characters, end exclusive.

    The whole text is searched; a null or empty text has none.  All other columns stay; an older column named
    secrets is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text.as_py() or "", field)] for text in texts], kind)]

    return with_text_columns(docs, scan, "secrets array<struct<kind: string, start: int, end: int>>")


def mask_secrets(scanned: DataFrame) -> DataFrame:
    """Replace each span of the column secrets in text by a fixed mark; overlapping spans become one mark."""
    merged = F.expr("""aggregate(secrets, struct('' AS done, 0 AS upto), (state, s) ->
        struct(concat(state.done, IF(s.start >= state.upto, concat(substring(text, state.upto + 1, s.start - state.upto), '[SECRET]'), '')) AS done,
               greatest(state.upto, s.end) AS upto))""")
    return scanned.withColumn("_masked", merged).withColumn("text", F.when(F.size("secrets") > 0, F.expr(
        "concat(_masked.done, substring(text, _masked.upto + 1))")).otherwise(F.col("text"))).drop("_masked")
