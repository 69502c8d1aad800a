"""Classification metrics as SQL expressions over the columns ``tp``, ``fp``, ``fn`` and ``tn``.

Class 1 (serious) is the positive class. Absent classes are excluded from macro averages.
"""

from __future__ import annotations

# Row predicate for each confusion matrix cell.
CONFUSION_CELLS = {
    "tp": "label = 1 AND prediction = 1",
    "fp": "label = 0 AND prediction = 1",
    "fn": "label = 1 AND prediction = 0",
    "tn": "label = 0 AND prediction = 0",
}
N_ROWS = "(tp + fp + fn + tn)"

_F1_SERIOUS = "try_divide(2 * tp, 2 * tp + fp + fn)"
_F1_LIGHT = "try_divide(2 * tn, 2 * tn + fp + fn)"
_RECALL_SERIOUS = "try_divide(tp, tp + fn)"
_RECALL_LIGHT = "try_divide(tn, tn + fp)"


def _mean_of_defined(first: str, second: str) -> str:
    return f"coalesce(({first} + {second}) / 2, {first}, {second})"


METRIC_FORMULAS = {
    "accuracy": f"try_divide(tp + tn, {N_ROWS})",
    "balanced_accuracy": _mean_of_defined(_RECALL_SERIOUS, _RECALL_LIGHT),
    "macro_f1": _mean_of_defined(_F1_SERIOUS, _F1_LIGHT),
    "f1_serious": f"coalesce({_F1_SERIOUS}, 0d)",
    "recall_serious": _RECALL_SERIOUS,
    "majority_share": f"try_divide(greatest(tp + fn, tn + fp), {N_ROWS})",
}


def metrics(*names: str) -> list[str]:
    """Return aliased select expressions for the named metrics."""
    return [f"{METRIC_FORMULAS[name]} AS {name}" for name in names]
