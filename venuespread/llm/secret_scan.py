"""Secrets in texts: fixed patterns, and a conditional random field learned from what they find."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .fill_in_middle import CharacterIndex
from .text import LOWER, Words, as_strings, hash_share, runs, word_hashes, words_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
KINDS = ("assign", "access", "hex", "learned")
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"

SAMPLE_TEXTS = 20_000   # that the field learns from, about
WINDOWS = 3_000         # stretches of tokens kept of them at most
REACH = 12              # tokens on either side of a stretch's middle
BUCKETS = 1024          # hashed words
OUTSIDE, BEGIN, INSIDE = 0, 1, 2


def pattern_spans(text: str, longest: int) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns by start, then kind; `longest` is the length of the text's longest word in bytes."""
    found, lower = [], text.encode().lower()
    if any(k in lower for k in KEYWORDS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if longest >= 32:
        found += [("hex", m.start(), m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 32]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# Features of a token: shares of kinds of characters, length, changes between kinds, the words around it, the text.
_CODES = np.arange(256)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | (_CODES >= 97) & (_CODES <= 122)
GROUPS = (8, 5, 5, 5, 6, BUCKETS, BUCKETS, BUCKETS, 8, 8, 4)
OFFSETS = np.cumsum((0, *GROUPS[:-1]))


def token_features(words: Words) -> np.ndarray:
    """One row of feature numbers per token."""
    data, length = words.data, words.ends - words.starts

    def inside(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[words.ends] - sums[words.starts]

    digits, letters = _DIGIT[data], _LETTER[data]
    n_digits, n_upper, n_letters = inside(digits), inside(_UPPER[data]), inside(letters)
    turns = inside(np.concatenate(([False], digits[1:] != digits[:-1]))[:len(data)])

    def share(n: np.ndarray) -> np.ndarray:
        return np.minimum(4, -(-4 * n // np.maximum(length, 1)))

    size = np.minimum(7, np.log2(np.maximum(length, 1)).astype(np.int64))
    own = (word_hashes(words._replace(data=LOWER[data])) >> np.uint64(54)).astype(np.int64)
    before, behind = np.roll(own, 1), np.roll(own, -1)
    size_before, size_behind = np.roll(size, 1), np.roll(size, -1)
    filled = np.diff(words.first) > 0
    for column, edge in ((before, words.first[:-1]), (size_before, words.first[:-1]), (behind, words.first[1:] - 1), (size_behind, words.first[1:] - 1)):
        column[edge[filled]] = 0
    signs = np.concatenate(([0], np.cumsum(length - n_letters - n_digits)))
    total = np.concatenate(([0], np.cumsum(length)))
    noise = np.minimum(3, 16 * (signs[words.first[1:]] - signs[words.first[:-1]]) // np.maximum(1, total[words.first[1:]] - total[words.first[:-1]]))
    return np.stack([size, share(n_digits), share(n_upper), share(length - n_letters - n_digits), np.minimum(5, turns),
                     own, before, behind, size_before, size_behind, np.repeat(noise, np.diff(words.first))], axis=1) + OFFSETS


class Field(NamedTuple):
    """Weights of a linear-chain conditional random field: features x labels, and from label x to label."""

    weights: np.ndarray
    moves: np.ndarray


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(features: np.ndarray, labels: np.ndarray, rounds: int = 60) -> Field:
    """Maximum likelihood with a penalty on large weights; features: stretches x tokens x features, labels: stretches x tokens."""
    n, length, _ = features.shape
    size = sum(GROUPS)
    allowed = np.zeros((3, 3))
    allowed[OUTSIDE, INSIDE] = -1e4  # a secret starts with its first token
    parameters = np.zeros(size * 3 + 9)
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    truth, rows = np.eye(3)[labels], np.arange(3)
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    for turn in range(1, rounds + 1):
        weights, moves = parameters[:-9].reshape(size, 3), parameters[-9:].reshape(3, 3) + allowed
        scores = weights[features].sum(axis=2)
        scores[:, 0, INSIDE] -= 1e4
        forward, backward = np.zeros((length, n, 3)), np.zeros((length, n, 3))
        forward[0] = scores[:, 0]
        for t in range(1, length):
            forward[t] = scores[:, t] + log_sum(forward[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            backward[t] = log_sum(moves + (scores[:, t + 1] + backward[t + 1])[:, None, :], 2)
        whole = log_sum(forward[-1], 1)
        chance = np.exp(forward + backward - whole[:, None]).transpose(1, 0, 2)
        expected = sum(np.exp(forward[t][:, :, None] + moves + (scores[:, t + 1] + backward[t + 1])[:, None, :] - whole[:, None, None]).sum(axis=0) for t in range(length - 1))
        wrong = (chance - truth).reshape(-1, 3)
        slope = np.stack([np.bincount(features.reshape(-1), np.repeat(wrong[:, label], features.shape[2]), size) for label in rows], axis=1)
        gradient = np.concatenate([slope.ravel(), (expected - pairs).ravel()]) / n + 1e-3 * parameters
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        parameters -= 0.1 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    return Field(parameters[:-9].reshape(size, 3), parameters[-9:].reshape(3, 3) + allowed)


def best_labels(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """Viterbi: the most likely labels of one text."""
    (oo, ob, _), (bo, bb, bi), (io, ib, ii) = moves.tolist()
    o, b, i = scores[0, 0], scores[0, 1], -1e9
    back = []
    for so, sb, si in scores[1:].tolist():
        from_o = (o + oo, OUTSIDE) if o + oo >= max(b + bo, i + io) else (b + bo, BEGIN) if b + bo >= i + io else (i + io, INSIDE)
        from_b = (o + ob, OUTSIDE) if o + ob >= max(b + bb, i + ib) else (b + bb, BEGIN) if b + bb >= i + ib else (i + ib, INSIDE)
        from_i = (b + bi, BEGIN) if b + bi >= i + ii else (i + ii, INSIDE)
        back.append((from_o[1], from_b[1], from_i[1]))
        o, b, i = from_o[0] + so, from_b[0] + sb, from_i[0] + si
    labels = [max(((o, 0), (b, -1), (i, -2)))[1] * -1]
    for step in reversed(back):
        labels.append(step[labels[-1]])
    return labels[::-1]


def learned_spans(words: Words, field: Field) -> dict[int, list[tuple[int, int]]]:
    """Byte ranges within the run of what the field tags as secrets, by row."""
    if not len(words.starts):
        return {}
    scores = np.zeros((len(words.starts), 3))
    for column in token_features(words).T:
        scores += field.weights[column]
    # A tagged stretch must gain on leaving all its tokens outside; where no token can, Viterbi would tag none.
    bonus = 2 * max(0.0, float((field.moves - field.moves[OUTSIDE, OUTSIDE]).max()))
    hopeful = np.flatnonzero(scores[:, 1:].max(axis=1) - scores[:, 0] + bonus > 0)
    found = {}
    for row in np.unique(np.searchsorted(words.first, hopeful, side="right") - 1).tolist():
        a, b = words.first[row], words.first[row + 1]
        labels, spans = best_labels(scores[a:b], field.moves), []
        for at, label in enumerate(labels, a):
            if label == BEGIN:
                spans.append((int(words.starts[at]), int(words.ends[at])))
            elif label == INSIDE:
                spans[-1] = spans[-1][0], int(words.ends[at])
        if spans:
            found[row] = spans
    return found


def learn_field(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> Field | None:
    """Learn from at most about `sample` different texts, chosen by a hash of their content and labelled by the fixed patterns; None without matches."""
    share = min(1.0, sample / max(1, docs.count()))

    def stretches(batches):
        for batch in batches:
            texts = as_strings(batch.column("text"))
            for row, stop in runs(texts):
                words, rows = words_of(texts, row, stop), []
                if not len(words.starts):
                    continue
                features, labels = token_features(words), np.zeros(len(words.starts), np.int64)
                longest = np.zeros(stop - row, np.int64)
                np.maximum.at(longest, np.repeat(np.arange(stop - row), np.diff(words.first)), words.ends - words.starts)
                middles, index, base = [], CharacterIndex.of(words.data), 0
                for i in range(stop - row):
                    text = texts[row + i].as_py()
                    a, b = words.first[i], words.first[i + 1]
                    for _, start, end in pattern_spans(text, longest[i]):
                        left, right = index.bytes(np.array([base + start, base + end]))
                        inside = np.flatnonzero((words.ends[a:b] > left) & (words.starts[a:b] < right)) + a
                        if not labels[inside].any():
                            labels[inside], labels[inside[0]] = INSIDE, BEGIN
                            middles.append((int(inside[0]), a, b))
                    if b > a:
                        middles.append((int(a + (b - a) // 2), a, b))
                    base += len(text)
                for middle, a, b in middles:
                    low = max(a, min(middle - REACH, b - 2 * REACH))
                    if b - low >= 2 * REACH:
                        part = slice(low, low + 2 * REACH)
                        cut = labels[part].copy()
                        cut[0] = BEGIN if cut[0] == INSIDE else cut[0]
                        rows.append((bool(cut.any()), features[part].ravel(), cut))
                if rows:
                    found, seen, tags = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(list(seen), pa.list_(pa.int64())), pa.array(list(tags), pa.list_(pa.int64()))], names=["found", "features", "labels"])

    chosen = docs.where("text IS NOT NULL").select("text").where(hash_share("text") < share).distinct()
    rows = chosen.mapInArrow(stretches, "found boolean, features array<bigint>, labels array<bigint>")
    rows = rows.orderBy(F.desc("found"), F.xxhash64("features")).limit(WINDOWS).collect()
    if not any(r.found for r in rows):
        return None
    features = np.array([r.features for r in rows]).reshape(len(rows), 2 * REACH, len(GROUPS))
    return train(features, np.array([r.labels for r in rows]))


def masked(text: str, secrets: list[tuple[str, int, int]], mask: str) -> str:
    """The text with the mask in place of every secret; secrets that overlap share one mask."""
    pieces, at = [], 0
    for _, start, end in secrets:
        if start >= at:
            pieces += text[at:start], mask
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def with_secrets(docs: DataFrame, field: Field | None, mask: str | None = None) -> DataFrame:
    """docs with `secrets`: kind, start and end (characters, end exclusive) of every secret, by start, then kind.

    Matches of the fixed patterns always count; the field adds spans that touch
    none of them.  With a mask, the text returned has it in place of every secret.
    Null and empty texts have no secrets.  A column named secrets in docs is
    replaced.
    """
    kept = docs.drop("secrets")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields] + [f"secrets {SPANS}"])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            texts = as_strings(batch.column("text"))
            for row, stop in runs(texts):
                words = words_of(texts, row, stop)
                longest = np.zeros(stop - row, np.int64)
                np.maximum.at(longest, np.repeat(np.arange(stop - row), np.diff(words.first)), words.ends - words.starts)
                learned, result, base = learned_spans(words, field) if field else {}, [], 0
                index = CharacterIndex.of(words.data) if learned else None
                part = batch.slice(row, stop - row)
                changed = {}
                for i in range(stop - row):
                    text = texts[row + i].as_py()
                    spans = pattern_spans(text, longest[i])
                    if i in learned:
                        more = (index.characters(np.array(learned[i])) - base).tolist()
                        more = [("learned", a, b) for a, b in more if all(b <= s[1] or a >= s[2] for s in spans)]
                        spans = sorted(spans + more, key=lambda s: (s[1], KINDS.index(s[0])))
                    base += len(text)
                    if spans and mask is not None:
                        changed[i] = masked(text, spans, mask)
                    result.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                if changed:
                    column = [changed.get(i, text) for i, text in enumerate(part.column("text").to_pylist())]
                    part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(column, part.schema.field("text").type))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(result, kind)], names=[*batch.schema.names, "secrets"])

    return kept.mapInArrow(scan, schema)


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document, counted by pattern and as text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_secrets(docs, learn_field(docs)).select("doc_id", "secrets")
    counts = [F.size(F.expr(f"filter(secrets, s -> s.kind = '{k}')")).cast("bigint").alias(f"n_{k}") for k in KINDS[:3]]
    base = F.filter("secrets", lambda s: s["kind"] != "learned")
    return found.select("doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("secrets")).alias("spans"))
