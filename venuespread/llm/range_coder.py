"""A static range asymmetric numeral system over blocks of token ids, vectorised over interleaved lanes.

Token i of a block belongs to lane i % lanes.  All lanes share one stream of
32-bit words.  At fixed steps the lanes' states are kept as checkpoints, so that
every stretch between two checkpoints can be decoded by itself.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

TABLE_BITS = 20
LANES = 1024
STEPS_PER_CHECKPOINT = 256
LOWEST = np.uint64(1 << 31)  # states lie between this and 2**63
_BITS, _WORD, _LOW = np.uint64(TABLE_BITS), np.uint64(32), np.uint64((1 << 32) - 1)


def frequency_table(ids: np.ndarray) -> np.ndarray:
    """Shares of 2**TABLE_BITS for every id up to the largest; ids that occur get at least one."""
    counts = np.bincount(ids)
    present = counts > 0
    room = (1 << TABLE_BITS) - int(present.sum())
    if room < 0:
        raise ValueError("more distinct ids than the table has places")
    table = present + counts * room // max(1, len(ids))
    table[np.argmax(counts)] += (1 << TABLE_BITS) - table.sum()
    return table.astype(np.uint64)


class Block(NamedTuple):
    size: int            # ids in the block
    lanes: int
    steps: int           # steps between checkpoints
    states: np.ndarray   # checkpoints x lanes
    at: np.ndarray       # first word of each checkpoint's stretch
    words: np.ndarray
    checksums: np.ndarray  # crc32 of the ids of each stretch


def encode(ids: np.ndarray, table: np.ndarray) -> Block:
    lanes = max(1, min(LANES, len(ids) // 64))
    total = -(-len(ids) // lanes)
    stretches = max(1, -(-total // STEPS_PER_CHECKPOINT))
    steps = -(-total // stretches)
    padded = np.full(stretches * steps * lanes, np.argmax(table), np.int64)
    padded[:len(ids)] = ids
    before = np.cumsum(table) - table
    share, base = table[padded].reshape(-1, lanes), before[padded].reshape(-1, lanes)
    limit = share << np.uint64(63 - TABLE_BITS)
    state = np.full(lanes, LOWEST, np.uint64)
    states, sent, out, count = np.zeros((stretches, lanes), np.uint64), np.zeros(stretches, np.int64), [], 0
    for step in range(len(share) - 1, -1, -1):
        full = state >= limit[step]
        if full.any():
            out.append((state[full] & _LOW).astype("<u4"))
            count += len(out[-1])
            state = np.where(full, state >> _WORD, state)
        quotient = state // share[step]
        state = (quotient << _BITS) + (state - quotient * share[step]) + base[step]
        if step % steps == 0:
            states[step // steps], sent[step // steps] = state, count
    stretch = steps * lanes
    checksums = [zlib.crc32(ids[i * stretch:(i + 1) * stretch].astype("<u4")) for i in range(stretches)]
    words = np.concatenate(out[::-1]) if out else np.zeros(0, "<u4")
    return Block(len(ids), lanes, steps, states, count - sent, words, np.array(checksums, np.uint32))


class Decoder:
    """Decodes blocks written with one frequency table."""

    def __init__(self, table: np.ndarray):
        self.table, self.before = table, np.cumsum(table) - table
        self.symbol = np.repeat(np.arange(len(table), dtype=np.uint32), table.astype(np.int64))

    def decode(self, block: Block) -> np.ndarray:
        """The block's ids, all stretches at once; raises if a stretch does not match its checksum."""
        state, at = block.states.copy(), block.at.astype(np.int64).copy()
        words = np.concatenate([block.words, np.zeros(1, "<u4")]).astype(np.uint64)
        out = np.empty((len(state), block.steps, block.lanes), np.uint32)
        for step in range(block.steps):
            slot = state & np.uint64((1 << TABLE_BITS) - 1)
            out[:, step] = found = self.symbol[slot.astype(np.int64)]
            state = self.table[found] * (state >> _BITS) + slot - self.before[found]
            low = state < LOWEST
            order = np.cumsum(low, axis=1)
            pick = np.minimum(at[:, None] + order - 1, len(words) - 1)
            state = np.where(low, state << _WORD | words[pick], state)
            at += order[:, -1]
        ids, stretch = out.reshape(-1)[:block.size], block.steps * block.lanes
        for i, expected in enumerate(block.checksums.tolist()):
            if zlib.crc32(ids[i * stretch:(i + 1) * stretch].astype("<u4")) != expected:
                raise ValueError("token block is damaged")
        return ids
