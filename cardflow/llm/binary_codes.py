"""Binary codes of vectors by iterative quantisation, and keys cut from them to look up near vectors.

A rotation is learned that turns the vectors so that they lie as close as possible to the corners of
a cube; the signs of the turned vector are its code. Vectors at a small angle differ in few bits, so a
piece of the code is often the same for both. Each table of the search is keyed by one piece.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 30


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision; they must be finite and not all zero."""
    vectors = np.asarray(vectors, dtype=np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learned_rotation(vectors: np.ndarray, dice: np.random.Generator, rounds: int = ROUNDS) -> np.ndarray:
    """The rotation that brings centred ``vectors`` close to the corners of a cube, from a random start."""
    rotation = np.linalg.qr(dice.standard_normal((vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        corners = np.where(vectors @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(vectors.T @ corners)
        rotation = left @ right
    return rotation


@dataclass
class CodeTables:
    """``tables`` keys of ``bits`` bits for each vector, cut from the codes of one or more rotations."""

    centre: np.ndarray
    rotations: np.ndarray  # dimensions x all code bits
    bits: int
    tables: int

    def keys(self, units: np.ndarray) -> np.ndarray:
        """One row of keys per vector; keys of different tables never coincide."""
        places = self.bits * np.arange(self.tables)[:, None] + np.arange(self.bits)
        signs = (units - self.centre) @ self.rotations >= 0
        values = signs[:, places].astype(np.int64) @ (1 << np.arange(self.bits, dtype=np.int64))
        return values + (np.arange(self.tables, dtype=np.int64) << self.bits)


def learned_tables(units: np.ndarray, bits: int, cosine: float, recall: float, seed: int = 7) -> CodeTables:
    """Codes learned from sample vectors, with as many tables as the wanted ``recall`` takes.

    Recall is measured where it is hardest: each sample vector gets a made partner at exactly ``cosine``,
    and tables are added until that share of the partners meets in at least one of them. In few dimensions
    learning ends at the same rotation from every start; random ones then follow, which differ.
    """
    dice = np.random.default_rng(seed)
    size = units.shape[1]
    bits = min(bits, size)
    centre = units.mean(axis=0) if len(units) > size else np.zeros(size)
    if size > 1:
        aside = dice.standard_normal(units.shape)
        aside -= (aside * units).sum(axis=1, keepdims=True) * units
        partners = cosine * units + np.sqrt(1 - cosine ** 2) * unit_rows(aside)
    else:
        partners = units
    rotations, met, tables, rounds = [], np.zeros(len(units), dtype=bool), 0, ROUNDS
    while True:
        before = met.mean()
        rotations.append(learned_rotation(units - centre, dice, rounds)[:, :size // bits * bits])
        code = CodeTables(centre, rotations[-1], bits, size // bits)
        for same in (code.keys(units) == code.keys(partners)).T:
            met |= same
            tables += 1
            if met.mean() >= recall:
                return CodeTables(centre, np.hstack(rotations), bits, tables)
        if met.mean() - before < (1 - before) / 10:
            rounds = 0
