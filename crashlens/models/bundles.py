"""Feature bundling, which packs several binned features into one byte, and sparse histograms.

Most features occupy only a few bins. Features with at most 256 distinct bin combinations in a block
share a *bundle*: one byte per row that dictionary-encodes the combination. The encoding is
lossless, and a pass reads and aggregates once per bundle instead of once per feature. A *cell* is
a (feature, bin) pair.
"""

from __future__ import annotations

import numpy as np

from crashlens.models.passes import SparseSums

N_CODES = 256


def bundle_features(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bundle features by first-fit packing and return the arguments for :class:`BundledBins`."""
    codes = []
    bundle_of = np.zeros(len(bins), np.intp)
    cardinalities = np.array([np.count_nonzero(np.bincount(column)) for column in bins])
    for feature in np.argsort(-cardinalities, kind="stable"):
        for bundle, code in enumerate([*codes, np.zeros(bins.shape[1], np.uint8)]):
            pairs = code.astype(np.intp) * N_CODES + bins[feature]
            is_present = np.bincount(pairs) > 0
            if np.count_nonzero(is_present) <= N_CODES:
                codes[bundle : bundle + 1] = [
                    (is_present.cumsum() - 1).astype(np.uint8)[pairs]
                ]
                bundle_of[feature] = bundle
                break
    # Map unused codes to the first row's bins so that they do not mark extra cells as occupied.
    bin_of = np.repeat(bins[:, :1], N_CODES, axis=1)
    for feature, bundle in enumerate(bundle_of):
        bin_of[feature, codes[bundle]] = bins[feature]
    return np.array(codes), bundle_of, bin_of


class BundledBins:
    """An ``(n_features, n_rows)`` view of bundled bins that decodes each feature on first access.

    ``codes`` has one row per bundle, and ``bin_of`` maps a bundle's code to each feature's bin.
    """

    def __init__(
        self, codes: np.ndarray, bundle_of: np.ndarray, bin_of: np.ndarray
    ) -> None:
        self.codes = codes
        self.bundle_of = bundle_of
        self.bin_of = bin_of
        self._unpacked: dict[int, np.ndarray] = {}

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.bundle_of), self.codes.shape[1]

    def __getitem__(self, feature: int) -> np.ndarray:
        if feature not in self._unpacked:
            code = bytearray(self.codes[self.bundle_of[feature]].data)
            self._unpacked[feature] = np.frombuffer(
                code.translate(self.bin_of[feature]), np.uint8
            )
        return self._unpacked[feature]

    def head(self, n_rows: int) -> BundledBins:
        return BundledBins(self.codes[:, :n_rows], self.bundle_of, self.bin_of)

    def take(self, indices: np.ndarray) -> BundledBins:
        return BundledBins(
            self.codes.take(indices, axis=1, mode="wrap"), self.bundle_of, self.bin_of
        )

    def by_cell(
        self, values: np.ndarray, group_ids: np.ndarray, n_groups: int, counted: bool
    ) -> SparseSums:
        """Sum the real and imaginary parts of ``values`` by occupied cell and group.

        Row counts are included if ``counted`` is true.
        """
        occupied = np.zeros(self.bin_of.shape, bool)
        np.put_along_axis(occupied, self.bin_of, True, axis=1)
        cell_feature, cell_bin = np.nonzero(occupied)
        cell_sums = np.empty((len(cell_bin), n_groups, 2 + counted))
        offsets = group_ids.astype(np.uint32) * N_CODES
        indices = np.empty(len(group_ids), np.intp)
        for bundle, code in enumerate(self.codes):
            np.add(offsets, code, out=indices)
            np.add.at(sums := np.zeros(n_groups * N_CODES, complex), indices, values)
            sums = sums.view(float).reshape(-1, 2)
            if counted:
                sums = np.column_stack(
                    [sums, np.bincount(indices, minlength=len(sums))]
                )
            cells = np.flatnonzero(self.bundle_of[cell_feature] == bundle)
            code_sums = sums.reshape(n_groups, N_CODES, -1)
            # In a single-feature bundle, the codes already match the occupied cells in order.
            if np.count_nonzero(self.bundle_of == bundle) > 1:
                cell_mask = self.bin_of[cell_feature[cells]] == cell_bin[cells, None]
                code_sums = cell_mask.astype(float) @ code_sums
            cell_sums[cells] = code_sums[:, : len(cells)].swapaxes(0, 1)
        return occupied, cell_sums
