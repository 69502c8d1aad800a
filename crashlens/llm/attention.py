"""Gated attention pooling over a bag of passages (Ilse, Tomczak and Welling, 2018).

A passage is encoded as ``h = relu(x E + e)``. Its attention weight within its bag is the softmax of
``(tanh(h V) * sigmoid(h U)) w``, and the bag's score is a logistic function of the weighted mean of
``h``. All weights are learned from bag-level labels (multiple instance learning).
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from crashlens.llm import arrays

HIDDEN_UNITS = 32
ATTENTION_UNITS = 16
BAGS_PER_BATCH = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = {"encoder": 1e-3, "output": 1e-3}


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """A gated attention model: the feature mean used to centre inputs, and the learned ``weights``."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, centre: np.ndarray, seed: int) -> GatedAttention:
        """Initialise random hidden weights and a zero output layer, so that every bag scores 0.5."""
        rng = np.random.default_rng(seed)
        shapes = {
            "encoder": (len(centre), HIDDEN_UNITS),
            "content": (HIDDEN_UNITS, ATTENTION_UNITS),
            "gate": (HIDDEN_UNITS, ATTENTION_UNITS),
            "query": (ATTENTION_UNITS,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {name: np.zeros(HIDDEN_UNITS) for name in ("encoder_bias", "output")}
        return cls(centre, weights | {"output_bias": np.zeros(1)})

    @classmethod
    def from_json(cls, text: str) -> GatedAttention:
        weights = {name: np.array(values) for name, values in json.loads(text).items()}
        return cls(weights.pop("centre"), weights)

    def to_json(self) -> str:
        state = self.weights | {"centre": self.centre}
        return json.dumps({name: values.tolist() for name, values in state.items()})

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> GatedAttention:
        """Minimise the log loss with Adam. Bag ``i`` is the next ``counts[i]`` rows of ``features``."""
        model = cls.untrained(features.mean(0), seed)
        rng = np.random.default_rng(seed)
        weights = model.weights
        bags = np.split(features, arrays.lengths_to_offsets(counts)[1:-1])
        first_moment = dict.fromkeys(weights, 0.0)
        second_moment = dict.fromkeys(weights, 0.0)
        for step in range(1, steps + 1):
            batch_ids = rng.integers(len(labels), size=BAGS_PER_BATCH)
            batch_features = np.concatenate([bags[bag_id] for bag_id in batch_ids])
            step_size = (
                LEARNING_RATE
                * (1 - step / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in model.gradients(
                batch_features, counts[batch_ids], labels[batch_ids]
            ).items():
                grad += WEIGHT_DECAY.get(name, 0) * weights[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
                weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return model

    def run(self, features: np.ndarray, counts: np.ndarray) -> _ForwardPass:
        """Run the forward pass, returning bag scores, passage attention and intermediate activations."""
        weights = self.weights
        bag_ids = arrays.lengths_to_segment_ids(counts)
        bag_starts = arrays.lengths_to_offsets(counts)[:-1]
        inputs = (features - self.centre) / 64
        hidden = np.maximum(inputs @ weights["encoder"] + weights["encoder_bias"], 0)
        content = np.tanh(hidden @ weights["content"])
        gate = _sigmoid(hidden @ weights["gate"])
        attention_logits = (content * gate) @ weights["query"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * hidden, bag_starts)
        score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardPass(inputs, hidden, content, gate, attention, pooled, score)

    def gradients(
        self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the bags' mean log loss with respect to each weight."""
        weights = self.weights
        bag_ids = arrays.lengths_to_segment_ids(counts)
        inputs, hidden, content, gate, attention, pooled, score = self.run(
            features, counts
        )
        error = (score - labels) / len(labels)
        weighted_error = attention * error[bag_ids]
        grad_attention_logits = weighted_error * (
            (hidden - pooled[bag_ids]) @ weights["output"]
        )
        grad_gated = np.outer(grad_attention_logits, weights["query"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_hidden = (hidden > 0) * (
            np.outer(weighted_error, weights["output"])
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": inputs.T @ grad_hidden,
            "encoder_bias": grad_hidden.sum(0),
            "content": hidden.T @ grad_content,
            "gate": hidden.T @ grad_gate,
            "query": (content * gate).T @ grad_attention_logits,
            "output": pooled.T @ error,
            "output_bias": error.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
