"""Weighted minwise signatures by throwing darts.

Every element owns a strip of unit cells: one for each unit of weight and each stretch of rank. Hashes
of the cell decide how many darts land in it, where, and which coordinate of the signature each one
plays for. A set is hit by the darts below its elements' weights, and each coordinate keeps the earliest
hit. Two sets agree in a coordinate with the probability of their weighted Jaccard similarity, and a
signature costs one look at each element instead of one for each element and coordinate.
"""

from __future__ import annotations

import math

import numpy as np

from fundlake.llm.words import mix

#: Ranks below 1 are split in halves down to 2**-FINEST.
FINEST = 10
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNIT = 2.0**-32


def _throw(cell: np.ndarray, low: np.ndarray | float, width: float) -> tuple[np.ndarray, ...]:
    """(cell position, dart hash, rank, weight within the cell) of all darts in cells of one rank width.

    Counts follow a Poisson law with mean `width`, at most 1.
    """
    chance, total, bounds = math.exp(-width), 0.0, []
    for k in range(1, 14):
        total += chance
        bounds.append(total)
        chance *= width / k
    count = np.searchsorted(bounds, (mix(cell) >> np.uint64(11)) * 2.0**-53, side="right")
    hit = np.flatnonzero(count)
    owner = np.repeat(hit, count[hit])
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count[hit]) - count[hit], count[hit])
    dart = mix(cell[owner] + _STEP * (number.astype(np.uint64) + np.uint64(1)))
    start = low[owner] if isinstance(low, np.ndarray) else low
    place = mix(dart ^ _STEP)
    return owner, dart, start + width * ((place >> np.uint64(32)) * _UNIT), (place & np.uint64(0xFFFFFFFF)) * _UNIT


def signatures(elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int,
               margin: float = 3.0) -> np.ndarray:
    """One row of `size` 64-bit values for each set; set i has elements offsets[i]:offsets[i+1].

    Elements are distinct hashes within a set, weights are positive. An empty set's row is all zeros.
    """
    sets = len(offsets) - 1
    out = np.zeros((sets, size), dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    mass = np.bincount(owner, weights, minlength=sets)
    if not len(elements):
        return out
    # Up to this rank a set expects size * (ln(size) + margin) darts, which leaves few coordinates open.
    until = size * (math.log(size) + margin) / np.maximum(mass, 1e-9)
    units = np.ceil(weights).astype(np.int64)
    strip = np.repeat(np.arange(len(elements)), units)
    level = np.arange(len(strip)) - np.repeat(np.cumsum(units) - units, units)
    cell = mix(elements[strip] + _STEP * level.astype(np.uint64))
    room, owner = weights[strip] - level, owner[strip]
    found = []

    def keep(at: np.ndarray, thrown: tuple[np.ndarray, ...]) -> None:
        place, dart, rank, weight = thrown
        ok = weight < room[at[place]]
        found.append((owner[at[place[ok]]], dart[ok], rank[ok]))

    for k in range(FINEST + 1):
        low = 0.0 if k == 0 else 2.0 ** (k - 1 - FINEST)
        at = np.flatnonzero(until[owner] > low)
        keep(at, _throw(cell[at] + np.uint64(k), low, 2.0**-FINEST if k == 0 else low))
    more = np.maximum(np.ceil(until[owner]).astype(np.int64) - 1, 0)
    at = np.repeat(np.arange(len(cell)), more)
    stretch = 1 + np.arange(len(at)) - np.repeat(np.cumsum(more) - more, more)
    keep(at, _throw(cell[at] + np.uint64(FINEST) + stretch.astype(np.uint64), stretch.astype(float), 1.0))

    owner, dart, rank = (np.concatenate(x) for x in zip(*found, strict=True))
    place = owner * size + ((dart >> np.uint64(20)) % np.uint64(size)).astype(np.int64)
    order = np.lexsort((rank, place))
    place = place[order]
    first = np.append(True, place[1:] != place[:-1])
    out.reshape(-1)[place[first]] = dart[order][first] | np.uint64(1)
    # Few sets still have an open coordinate; they throw again up to a higher rank.
    for i in np.flatnonzero((out == 0).any(axis=1) & (mass > 0)):
        part = slice(offsets[i], offsets[i + 1])
        out[i] = signatures(elements[part], weights[part], np.array([0, part.stop - part.start]), size, margin + 3)[0]
    return out
