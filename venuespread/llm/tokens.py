"""Token ids of whole texts from a public tokenizer file."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from .text import word_hashes, words_of

END_ID = 1  # appended to every document
TOKENIZER_FILE = "word_bpe_49k.json"
SLOTS = 1 << 21          # remembered words
MAX_KEPT_IDS = 10_000_000


def tokenizer_path(path: str | None = None) -> str:
    """The given path, or the word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def piece_cuts() -> np.ndarray:
    """Where the tokenizer always cuts inside a word, by neighbouring ASCII bytes.

    Letters, single digits and runs of other signs are cut apart, but an
    apostrophe may hold on to the letters behind it ('s, 'll).
    """
    codes = np.arange(256)
    letter = (codes >= 97) & (codes <= 122) | (codes >= 65) & (codes <= 90)
    digit = (codes >= 48) & (codes <= 57)
    sign = (codes > 32) & (codes < 127) & ~letter & ~digit
    quote = codes == 39
    return (letter[:, None] & (digit | sign) | digit[:, None] & (letter | digit | sign)
            | sign[:, None] & digit | (sign & ~quote)[:, None] & letter)


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    in_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
    samples = [chr(i) for i in (*range(128), *range(128, 2048, 64), *range(128, 192), *range(2048, 65536, 4096), 0x10000, 0x40000, 0x80000, 0xC0000, 0x100000) if not 0xD800 <= i < 0xE000]
    return {b: c for s in samples for b, c in zip(s.encode(), in_bytes.pre_tokenize_str(s)[0][0])}


class TextTokens:
    """Token ids of many texts at once, for tokenizers that drop white space.

    Such a tokenizer never joins tokens across white space, so a text's ids are
    those of its words one after another.  A table of fixed size remembers words
    by their 64-bit hash; a word pushed out of it is simply encoded again.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if not steps or steps[0]["type"] != "Split" or steps[0]["behavior"] != "Removed" or not steps[0]["invert"]:
            raise ValueError(f"{path}: not a tokenizer that drops white space")
        self.lower = "Lowercase" in [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.cuts = piece_cuts()
        # The model alone, for pieces that are already normalised, cut and written in its byte alphabet.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        self.alphabet = byte_alphabet()
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.at = np.zeros(SLOTS, np.int64)
        self.size = np.zeros(SLOTS, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each."""
        # One piece each: words of ASCII letters only.
        owner = [i for i, word in enumerate(words) if word.isalpha()]
        pieces = [words[i].lower().decode() for i in owner]
        rest = [i for i, word in enumerate(words) if not word.isalpha()]
        # Special tokens are looked for before anything else.
        special = {i: self.tokenizer.encode(words[i].decode(), add_special_tokens=False).ids for i in rest if b"<|" in words[i]}
        rest = [i for i in rest if i not in special]
        texts = self.tokenizer.normalizer.normalize_str(b" ".join([words[i] for i in rest]).decode()).split(" ")
        if len(texts) != len(rest):  # a word holds white space outside ASCII
            texts = [self.tokenizer.normalizer.normalize_str(words[i].decode()) for i in rest]
        for i, text in zip(rest, texts):
            for piece in self.split(text):
                pieces.append(piece.encode().decode("latin-1").translate(self.alphabet))
                owner.append(i)
        found = self.plain.encode(" ".join(pieces), add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        owner = np.array(owner, np.int64)[np.array(found.word_ids, np.int64)] if len(ids) else np.zeros(0, np.int64)
        if len(ids) or special:
            ids = np.concatenate([ids, *(np.array(x, np.uint32) for x in special.values())])
            owner = np.concatenate([owner, *(np.full(len(x), i) for i, x in special.items())]).astype(np.int64)
            order = np.argsort(owner, kind="stable")
            ids, owner = ids[order], owner[order]
        return ids, np.bincount(owner, minlength=len(words))

    def encode(self, column: pa.LargeStringArray, row: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of rows row to stop, each row closed by the end id, and where each row's ids begin and end."""
        words = words_of(column, row, stop, self.lower, self.cuts)
        if b"<|" in words.data.tobytes():
            words = words_of(column, row, stop)
        if len(self.ids) > MAX_KEPT_IDS:
            self.forget()
        hashes = np.maximum(word_hashes(words), np.uint64(1))
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        at, size = self.at[slot], self.size[slot]
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            _, once, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            chosen, data = new[once], words.data.tobytes()
            ids, sizes = self.encode_words([data[a:b] for a, b in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist())])
            begins = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, ids])
            at[new], size[new] = begins[same], sizes[same]
            self.keys[slot[chosen]], self.at[slot[chosen]], self.size[slot[chosen]] = hashes[chosen], begins, sizes
        # Each row's end id stands as one more word behind its own words.
        ends = words.first[1:]
        at, size = np.insert(at, ends, -1), np.insert(size, ends, 1)
        bounds = np.concatenate(([0], np.cumsum(size)))
        pick = np.repeat(at - bounds[:-1], size) + np.arange(bounds[-1])
        closing = bounds[1:][ends + np.arange(len(ends))] - 1
        pick[closing] = 0
        ids = self.ids[pick] if len(self.ids) else np.zeros(len(pick), np.uint32)
        ids[closing] = END_ID
        return ids, np.concatenate(([0], closing + 1))


@functools.lru_cache(maxsize=1)
def text_tokens(path: str) -> TextTokens:
    """One per Python worker, kept from task to task."""
    return TextTokens(path)
