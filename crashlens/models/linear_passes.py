"""Per-block loss, gradient and Gram matrix computations for fitting linear models."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crashlens.models.passes import Block, serialize_block
from crashlens.operators.blocks import rebatch_into_blocks, to_matrix

# Maximum number of coefficients in the dense preconditioner (128 MB). The highest-cardinality
# categorical columns fall back to a diagonal approximation if they do not fit.
MAX_DENSE_WIDTH = 4096

# Blocks of this size keep their working arrays in the CPU cache.
CACHE_SIZED_ROWS = 30_000

# Adjacent categorical columns are bundled as long as they have at most this many slot combinations.
MAX_GROUP_SLOTS = 2048

# Maps each row's signed margin (positive if classified correctly) to its loss and loss derivative.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def log_loss(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    loss = np.log1p(np.exp(-np.abs(agreement))) + np.maximum(-agreement, 0)
    return loss, np.expm1(-loss)


def squared_hinge(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hinge = np.maximum(1 - agreement, 0)
    return hinge**2, -2 * hinge


class GramMatrix(NamedTuple):
    """Weighted ``X'X``, stored as its diagonal plus the submatrix selected by ``is_dense``."""

    diagonal: np.ndarray
    is_dense: np.ndarray
    dense: np.ndarray


@dataclass(frozen=True)
class CoefficientLayout:
    """Layout of the coefficient vector: one-hot slots, then numeric features, then the intercept.

    In a block, ``slots[j]`` holds each row's combined slot index for column bundle ``j``, and
    ``numbers`` holds the numeric features. A pass therefore reads each row once per bundle rather
    than once per column.
    """

    codes: dict[str, slice]
    numbers: slice

    @classmethod
    def of(cls, n_slots: Mapping[str, int], n_numerics: int) -> CoefficientLayout:
        column_slices, start = {}, 0
        for name, size in n_slots.items():
            column_slices[name] = slice(start, start + size)
            start += size
        return cls(column_slices, slice(start, start + n_numerics + 1))

    @property
    def width(self) -> int:
        return self.numbers.stop

    @cached_property
    def bundles(self) -> list[list[slice]]:
        bundles = []
        for span in self.codes.values():
            if (
                not bundles
                or math.prod(_get_group_shape([*bundles[-1], span])) > MAX_GROUP_SLOTS
            ):
                bundles.append([])
            bundles[-1].append(span)
        return bundles

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = np.array([span.start for span in self.codes.values()], np.int32)
        for table in rebatch_into_blocks(batches, CACHE_SIZED_ROWS):
            slots = to_matrix(table["slots"], null=-1) - offsets
            if (slots < 0).any():
                raise ValueError(
                    "A training row has a category that the profile has not seen"
                )
            columns = iter(slots.T.copy())
            slot_dtype = np.min_scalar_type(max(self.width, MAX_GROUP_SLOTS))
            bundled_slots = np.empty((len(self.bundles), table.num_rows), slot_dtype)
            for flat_idx, bundle in zip(bundled_slots, self.bundles, strict=True):
                flat_idx[:] = np.ravel_multi_index(
                    [next(columns) for _ in bundle], _get_group_shape(bundle)
                )
            block = Block(
                slots=bundled_slots,
                numbers=to_matrix(table["numbers"]).T.copy(),
                label=table["label"].to_numpy().astype(np.uint8),
            )
            yield from serialize_block(block).to_batches()

    @cached_property
    def dense(self) -> CoefficientLayout:
        """Layout of the dense submatrix, with as many lowest-cardinality columns as fit."""
        sizes = {name: span.stop - span.start for name, span in self.codes.items()}
        n_numeric_terms = self.numbers.stop - self.numbers.start
        while sizes and sum(sizes.values()) + n_numeric_terms > MAX_DENSE_WIDTH:
            del sizes[max(sizes, key=sizes.get)]
        return CoefficientLayout.of(sizes, n_numeric_terms - 1)

    def covers(self, code_columns: Iterable[str]) -> np.ndarray:
        """Return a coefficient mask for ``code_columns``, the numeric features and the intercept."""
        mask = np.zeros(self.width, bool)
        for span in (*map(self.codes.get, code_columns), self.numbers):
            mask[span] = True
        return mask

    def products(self, block: Block, row_weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Compute the block's partial sums of the weighted ``X'X``, for :meth:`gram` to assemble."""
        sample_weights = row_weights[block.label]
        slots = block.slots.astype(np.intp)
        unbundled_slots = (
            column.ravel().take(flat_idx, mode="wrap")
            for flat_idx, bundle in zip(slots, self.bundles, strict=True)
            for column in np.indices(_get_group_shape(bundle))
        )
        slots_by_column = dict(zip(self.codes, unbundled_slots, strict=True))
        numbers = _append_intercept_row(block)
        columns = [
            (slots_by_column[name], span.stop - span.start)
            for name, span in self.dense.codes.items()
        ]
        crosstabs = (
            np.bincount(
                first * n_second + second, sample_weights, n_first * n_second
            ).reshape(n_first, -1)
            for (first, n_first), (second, n_second) in combinations(columns, 2)
        )
        numeric_products = [
            self._column_sums(slots, numbers, sample_weights * x) for x in numbers
        ]
        return (
            self._column_sums(slots, numbers**2, sample_weights),
            np.array(numeric_products),
            *crosstabs,
        )

    def gram(self, products: Sequence[np.ndarray]) -> GramMatrix:
        diagonal, numeric_products, *crosstabs = products
        is_dense = self.covers(self.dense.codes)
        numeric_span = self.dense.numbers
        dense = np.diag(diagonal[is_dense])
        dense[numeric_span], dense[:, numeric_span] = (
            numeric_products[:, is_dense],
            numeric_products[:, is_dense].T,
        )
        pairs = combinations(self.dense.codes.values(), 2)
        for (first, second), crosstab in zip(pairs, crosstabs, strict=True):
            dense[first, second], dense[second, first] = crosstab, crosstab.T
        return GramMatrix(diagonal, is_dense, dense)

    def objectives(
        self, block: Block, trials: Sequence[tuple[Loss, np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the block's total loss and gradient per ``(loss, weights, coefficients)`` trial."""
        slots = block.slots.astype(np.intp)
        sign = 2.0 * block.label - 1
        numbers = _append_intercept_row(block)
        total_losses = []
        gradients = []
        for loss_fn, row_weights, coefficients in trials:
            margin = (coefficients[self.numbers, None] * numbers).sum(axis=0)
            for flat_idx, bundle in zip(slots, self.bundles, strict=True):
                bundle_coefficients = reduce(
                    np.add.outer, (coefficients[span] for span in bundle)
                )
                margin += bundle_coefficients.take(flat_idx, mode="wrap")
            sample_weights = row_weights[block.label]
            losses, derivatives = loss_fn(sign * margin)
            total_losses.append((sample_weights * losses).sum())
            gradients.append(
                self._column_sums(slots, numbers, sample_weights * sign * derivatives)
            )
        return np.array(total_losses), np.array(gradients)

    def _column_sums(
        self, slots: np.ndarray, numbers: np.ndarray, amount: np.ndarray
    ) -> np.ndarray:
        """Compute ``X' amount`` for the design matrix ``X`` encoded by ``slots`` and ``numbers``."""
        slot_sums = []
        for flat_idx, shape in zip(
            slots, map(_get_group_shape, self.bundles), strict=True
        ):
            sums = np.bincount(flat_idx, amount, math.prod(shape))
            for size in shape:
                slot_sums.append(sums.reshape(size, -1).sum(axis=1))
                sums = sums.reshape(size, -1).sum(axis=0)
        return np.concatenate([*slot_sums, (numbers * amount).sum(axis=1)])


def _get_group_shape(bundle: Sequence[slice]) -> list[int]:
    return [span.stop - span.start for span in bundle]


def _append_intercept_row(block: Block) -> np.ndarray:
    """Return the numeric features with a row of ones appended for the intercept."""
    return np.vstack([block.numbers, np.ones(len(block.label))])
