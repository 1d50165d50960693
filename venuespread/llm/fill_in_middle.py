"""Texts rearranged so that a language model learns to fill in a missing middle."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import as_strings, offsets_of, runs

PLAIN_PERCENT = 10            # texts left as they are
SUFFIX_FIRST_PERCENT = 20     # of the others, those that begin with the suffix
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
ARROW_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


class CharacterIndex(NamedTuple):
    """Where UTF-8 bytes and characters part: only characters of several bytes are recorded.

    Between two of them, both count alike, so a cut needs one binary search and a sum.
    """
    positions: np.ndarray  # first byte of each character of several bytes
    excess: np.ndarray     # bytes beyond one a character, before each of them and in all

    @classmethod
    def of(cls, data: np.ndarray) -> CharacterIndex:
        positions = np.flatnonzero(data >= 0xC0)
        lead = data[positions]
        extra = 1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64)
        return cls(positions, np.concatenate(([0], np.cumsum(extra))))

    def characters(self, cuts: np.ndarray) -> np.ndarray:
        """Characters before each byte cut."""
        return cuts - self.excess[np.searchsorted(self.positions, cuts)]

    def bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each cut that is counted in characters."""
        return cuts + self.excess[np.searchsorted(self.positions - self.excess[:-1], cuts)]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of all units of the texts: runs of letters A to Z, and every other character alone."""
    letter = LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def rearranged(batch: pa.RecordBatch, unit: str):
    """The batch's texts with their middle moved to the end, a few megabytes of text at a time."""
    texts = as_strings(batch.column("text"))
    draws = np.stack([batch.column(f"h{i}").to_numpy() for i in (1, 2, 3, 4)])
    for row, stop in runs(texts):
        offsets = offsets_of(texts)[row:stop + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
        offsets, (h1, h2, h3, h4) = offsets - offsets[0], draws[:, row:stop]
        index = CharacterIndex.of(data)
        if unit == "word":
            starts = np.append(word_starts(data, offsets), len(data))
            first = np.searchsorted(starts[:-1], offsets)
        else:
            first = index.characters(offsets)
        n = np.diff(first)
        units = first[:-1] + np.sort([h1 % (n + 1), h2 % (n + 1)], axis=0)
        cuts = starts[units] if unit == "word" else index.bytes(units)
        marked = pc.match_substring_regex(texts.slice(row, stop - row), ANY_MARK).to_numpy(zero_copy_only=False)
        plain = (n == 0) | marked | (h3 % 100 >= 100 - PLAIN_PERCENT)
        form = np.where(plain, "plain", np.where(h4 % 100 < SUFFIX_FIRST_PERCENT, "spm", "psm"))
        whole, outputs = data.tobytes(), []
        for kind, begin, one, two, end in zip(form.tolist(), offsets.tolist(), *cuts.tolist(), offsets[1:].tolist()):
            prefix, middle, suffix = whole[begin:one], whole[one:two], whole[two:end]
            outputs.append(whole[begin:end] if kind == "plain" else
                           b"".join((b"<P>", prefix, b"<S>", suffix, b"<M>", middle) if kind == "psm" else (b"<S>", suffix, b"<P>", prefix, b"<M>", middle)))
        chars = index.characters(np.stack([offsets[:-1], *cuts]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, stop - row), pa.array(n), pa.array(form.tolist(), pa.string()),
                                          pa.array(chars[1] - chars[0], mask=plain), pa.array(chars[2] - chars[1], mask=plain), pa.array(outputs, pa.string())], schema=ARROW_SCHEMA)


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "word") -> DataFrame:
    """Cut every text at two random places and put its middle last: doc_id, n, form, prefix_chars, middle_chars, output.

    Cuts lie between units: words (runs of letters A to Z, any other character
    being a unit of its own) or, with unit="character", code points.  n counts
    them.  The form is psm (prefix, suffix, middle), spm (suffix, prefix, middle)
    or plain, the text unchanged: a tenth of the texts, and all that are null,
    empty or hold one of the marks.  The choice depends on seed and doc_id alone,
    so repeated rows come out alike; rows without a doc_id share one draw.  Other
    columns of docs are ignored, and an empty table gives no rows.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(draw, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"h{i + 1}") for i in range(4)]

    def rearrange(batches):
        for batch in batches:
            yield from rearranged(batch, unit)

    return docs.select(F.col("doc_id").cast("bigint"), "text", *numbers).mapInArrow(rearrange, SCHEMA)


def restored_text(form: Column, output: Column) -> Column:
    """The text that was cut, from its output and form."""
    parts = F.split(F.substring(output, len(PREFIX) + 1, 2**31 - 1), ANY_MARK, -1)
    order = {"psm": (0, 2, 1), "spm": (1, 2, 0)}
    joined = {kind: F.concat(*[F.get(parts, F.lit(i)) for i in places]) for kind, places in order.items()}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)


def middle_filling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged: digests of each output and of the text restored from it."""
    found = fill_in_middle(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"))


MIDDLE_FILLING_DOCUMENTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units,
           list_transform([0, 1, 2, 3], lambda i: ('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT) AS h
    FROM documents
), cut AS (
    SELECT *, len(units) AS n, least(h[1] % (len(units) + 1), h[2] % (len(units) + 1)) AS one, greatest(h[1] % (len(units) + 1), h[2] % (len(units) + 1)) AS two,
           CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain' WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, array_to_string(units[:one], '') AS prefix, array_to_string(units[one + 1:two], '') AS middle, array_to_string(units[two + 1:], '') AS suffix FROM cut
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars, CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""
