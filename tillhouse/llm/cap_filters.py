"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold. Similar vectors
share some filters, while unrelated vectors almost never do. Each direction concatenates one codeword per block
of coordinates. There can be billions of directions, but list decoding finds those that a vector passes using
only a few thousand inner products.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.hashing import mix64

# A vector's matching filters within one code are highly correlated, so many sparse codes with few blocks work best.
FILTERS_PER_CODE = 2
# Expected number of unrelated vectors that pass a filter. Caps shrink as the table grows to keep this constant.
FALSE_POSITIVES_PER_FILTER = 0.05

_MIN_VECTORS = 1000
_MIN_DIMENSIONS = 64
_MAX_CODEWORDS = 4096
_MAX_CODES = 128
_TRIAL_PAIRS = 1000


@dataclass(frozen=True)
class FilterPlan:
    """Parameters for `codes` rotations of a product code over vectors of dimension `length`.

    `cap_share` is the fraction of the unit sphere that each cap covers.
    """

    length: int
    cap_share: float
    codes: int = 1

    @classmethod
    def tuned(
        cls, length: int, num_vectors: int, min_cosine: float, miss_rate: float
    ) -> FilterPlan:
        """Return a plan with a false negative rate of about `miss_rate` for pairs with similarity `min_cosine`.

        A pair is missed if it shares no filter. Each code applies a random rotation, so the miss rate depends
        only on the angle and is estimated from random pairs. Caps are widened if too many codes would be needed.
        """
        plan = cls(length, FALSE_POSITIVES_PER_FILTER / max(num_vectors, _MIN_VECTORS))
        while (
            code_miss_rate := plan._miss_rate_of_one_code(min_cosine)
        ) ** _MAX_CODES > miss_rate:
            plan = replace(plan, cap_share=4 * plan.cap_share)
        return replace(
            plan, codes=math.ceil(math.log(miss_rate) / math.log(code_miss_rate))
        )

    def _miss_rate_of_one_code(self, cosine: float) -> float:
        trial_plan = replace(self, length=max(self.length, _MIN_DIMENSIONS), codes=1)
        base, orthogonal = unit(
            np.random.default_rng(0).standard_normal(
                (2, _TRIAL_PAIRS, trial_plan.length)
            )
        )
        orthogonal = unit(orthogonal - base * np.vecdot(orthogonal, base)[:, None])
        filters = CapFilters(trial_plan)
        left = filters.passed(base)
        right = filters.passed(cosine * base + math.sqrt(1 - cosine**2) * orthogonal)
        num_missed = sum(
            set(left[pair]).isdisjoint(right[pair]) for pair in range(_TRIAL_PAIRS)
        )
        return (num_missed + 1) / (_TRIAL_PAIRS + 1)


class CapFilters:
    """Spherical-cap filters for a plan. A fixed seed ensures that every task builds identical filters."""

    def __init__(self, plan: FilterPlan):
        num_directions = FILTERS_PER_CODE / plan.cap_share
        num_blocks = max(2, math.ceil(math.log(num_directions, _MAX_CODEWORDS)))
        block_dim = math.ceil(max(plan.length, _MIN_DIMENSIONS) / num_blocks)
        rng = np.random.default_rng(plan.length)
        rotations = np.linalg.qr(
            rng.standard_normal((plan.codes, num_blocks * block_dim, plan.length))
        ).Q
        codewords = rng.standard_normal(
            (num_blocks, math.ceil(num_directions ** (1 / num_blocks)), block_dim)
        )
        self._rotations = rotations.reshape(
            plan.codes, num_blocks, block_dim, plan.length
        )
        self._codewords = unit(codewords) / math.sqrt(num_blocks)
        self._names = rng.integers(1 << 63, size=plan.codes, dtype=np.uint64)
        self.threshold = _cap_threshold(num_blocks * block_dim, plan.cap_share)

    def block_scores(self, vectors: np.ndarray, code_index: int) -> np.ndarray:
        """Return partial inner products indexed by (block, vector, codeword).

        Summing one codeword's score from each block gives the inner product with that direction.
        """
        return vectors @ self._rotations[code_index].mT @ self._codewords.mT

    def passed(self, vectors: np.ndarray) -> RaggedArray:
        """Return the 64-bit ids of all filters that each unit vector passes."""
        matches = [
            self._list_decode(self.block_scores(vectors, i), code_id)
            for i, code_id in enumerate(self._names)
        ]
        rows, filter_ids = map(np.concatenate, zip(*matches, strict=True))
        ids_by_row = filter_ids[np.argsort(rows, kind="stable")].view(np.int64)
        return RaggedArray.of_lengths(
            ids_by_row, np.bincount(rows, minlength=len(vectors))
        )

    def _list_decode(
        self, scores: np.ndarray, code_id: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend candidate directions block by block, pruning those that can no longer reach the threshold."""
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.threshold
        rows = np.arange(len(slack))
        filter_ids = np.full(len(slack), code_id)
        remaining_slack = slack
        for loss in max_scores[:, :, None] - scores:
            row_indices, codewords = np.nonzero(loss <= slack[:, None])
            candidates = RaggedArray.of_lengths(
                codewords, np.bincount(row_indices, minlength=len(slack))
            ).take(rows)
            parents = candidates.owners
            remaining_slack = (
                remaining_slack[parents] - loss[rows[parents], candidates.values]
            )
            is_feasible = remaining_slack >= 0
            filter_ids = mix64(
                filter_ids[parents[is_feasible]]
                + candidates.values[is_feasible].astype(np.uint64)
            )
            rows = rows[parents[is_feasible]]
            remaining_slack = remaining_slack[is_feasible]
        return rows, filter_ids


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.sqrt(np.vecdot(scaled, scaled))[..., None]


def _cap_threshold(dimensions: int, cap_share: float) -> float:
    """Return the inner product threshold for a cap that covers the fraction `cap_share` of the unit sphere."""
    cosines = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - cosines**2) ** ((dimensions - 3) / 2))
    return float(np.interp(cap_share * cumulative_area[-1], cumulative_area, cosines))
