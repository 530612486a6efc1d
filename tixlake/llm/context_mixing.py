"""Bit predictions from the contexts of running text, mixed on the logistic scale.

Each word has a code of :data:`BITS` bits. The :data:`OWN` most frequent words have codes of their own, and all
others share the rest by their hash. A bit is predicted four times: from the words' overall shares, and from
what followed the last short word, that and the previous word, and those and the word before. Short words
tell languages and styles apart. A context is a hash; how often each bit was set in it is counted over the
training words, without the word that is predicted. A context seen seldom leans on the next shorter one.

A mixer adds the four predictions up. Its weights come in sets, chosen by the place of the bit and by how
often the longer contexts were seen, and are refined after each few thousand words.
"""

from __future__ import annotations

import numpy as np

BITS = 13
OWN = 1 << (BITS - 1)
STEP = 8_192
GATES = np.arange(9, dtype=np.int8)[:, None]
#: So many sightings of a context weigh as much as the next shorter one, from the shortest on.
LEAN = (30.0, 8.0, 1.0)
MIX = np.uint64(0x9E3779B97F4A7C15)


#: How many first bits two codes have in common, by their exclusive or; -1 past the codes.
FIRST_BITS = np.array([BITS - x.bit_length() for x in range(2 << BITS)], np.int8)


def joined(*parts: np.ndarray) -> np.ndarray:
    """A hash of several columns, with room for a code below it."""
    key = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        key = (key ^ part.astype(np.uint64)) * MIX
        key ^= key >> np.uint64(29)
    return key >> np.uint64(BITS)


def overall(shares: np.ndarray) -> list[np.ndarray]:
    """For each place of a bit, the probability of the last bit of every beginning of a code."""
    levels = [np.maximum(shares, 1e-12)]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
    return [(low / np.repeat(high, 2)).astype(np.float32) for high, low in zip(levels[:0:-1], levels[-2::-1])]


class Sightings:
    """How many training words share a context and the first bits of a code with each word."""

    def __init__(self, keys: np.ndarray, train: np.ndarray, in_order: bool):
        self.order = slice(None) if in_order else np.argsort(keys)
        keys = keys[self.order]
        self.trained = np.r_[0, np.cumsum(train[self.order], dtype=np.int32)].astype(np.float32)
        differ = np.minimum(keys[1:] ^ keys[:-1], np.uint64((1 << BITS) - 1 | 1 << BITS)).astype(np.uint16)
        # So many first bits are the same as those of the next word in order; -1 if the contexts differ.
        self.common = FIRST_BITS[differ]

    def __call__(self, bits: int) -> np.ndarray:
        edges = np.concatenate([[0], np.flatnonzero(self.common < bits) + 1, [len(self.common) + 1]])
        found = np.repeat(np.diff(self.trained[edges]), np.diff(edges))
        if isinstance(self.order, slice):
            return found
        placed = np.empty_like(found)
        placed[self.order] = found
        return placed


def log_probabilities(codes: np.ndarray, contexts: list[np.ndarray], train: np.ndarray, shares: list[np.ndarray],
                      rate: float = 0.02) -> np.ndarray:
    """The natural logarithm of each code's probability after its contexts, the shortest first.

    ``train`` marks the words to learn from, and ``shares`` comes from :func:`overall`.
    """
    if not len(codes):
        return np.zeros(0, np.float32)
    keys = [c << np.uint64(BITS) | codes.astype(np.uint64) for c in contexts]
    order = np.argsort(keys[-1])  # words are gone through by their longest context, however they arrived
    codes, train, total = codes[order], train[order], np.zeros(len(codes), np.float32)
    sightings = [Sightings(k[order], train, in_order=k is keys[-1]) for k in keys]
    own = train.astype(np.float32)
    before = [s(0) - own for s in sightings]
    for place in range(BITS):
        after = [s(place + 1) - own for s in sightings]
        beginning = codes >> (BITS - 1 - place)
        weights = np.zeros((1 + len(contexts), len(GATES)), np.float32)
        weights[-1] = 1
        for at in range(0, len(codes), STEP):
            part = slice(at, at + STEP)
            p = shares[place][beginning[part]]
            says = np.empty((len(weights), len(p)), np.float32)
            says[0] = p
            for i, (lean, n, k) in enumerate(zip(LEAN, before, after), 1):
                p = (k[part] + lean * p) / (n[part] + lean)
                says[i] = p
            np.clip(says, 1e-6, 1 - 1e-6, out=says)
            says = np.log(says / (1 - says))
            longer, longest = before[-2][part], before[-1][part]
            gate = (longer > 0).view(np.int8) * np.int8(3) + (longer > 3) * np.int8(3) + (longest > 0) + (longest > 3)
            chosen = (gate == GATES).astype(np.float32)
            p = 1 / (1 + np.exp(-np.clip((weights @ chosen * says).sum(axis=0), -14, 14)))
            total[part] += np.log(p)
            chosen *= own[part]
            weights += rate * (says * (1 - p)) @ chosen.T / (chosen.sum(axis=1) + 100)
        before = after
    found = np.empty_like(total)
    found[order] = total
    return found
