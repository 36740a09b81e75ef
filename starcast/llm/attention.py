"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

With passage vectors x: h = tanh(x E + b); a = softmax over the text's passages of (tanh(h V) * sigmoid(h U)) w; and
the text's score is sigmoid((sum of a h) c + d). Only texts have labels; the attention learns which passages matter.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starcast.llm.batches import sizes_to_offsets
from starcast.llm.passages import NUM_FEATURES, NUM_STYLE_FEATURES, Bags

HIDDEN_UNITS, ATTENTION_UNITS = 24, 12
STEPS, BATCH_TEXTS = 600, 128
LEARNING_RATE, WEIGHT_DECAY = 0.01, 1e-3


class Activations(NamedTuple):
    """Activations of one forward pass. ``pooled`` and ``scores`` are per text; the rest are per passage."""

    inputs: np.ndarray
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Network weights, with the mean (``centre``) and scale (``spread``) used to standardize the inputs."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls,
        bags: list[np.ndarray],
        labels: np.ndarray,
        seed: int = 0,
        steps: int = STEPS,
    ) -> "AttentionModel":
        """Minimize cross-entropy on the binary ``labels`` with Adam. With no training data, every score is 0.5."""
        rng = np.random.default_rng(seed)
        model = cls._untrained(bags, rng)
        moment1, moment2 = (
            {name: np.zeros_like(value) for name, value in model.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1 if bags else 0):
            batch_idx = rng.choice(
                len(bags), min(len(bags), BATCH_TEXTS), replace=False
            )
            lr = (
                LEARNING_RATE
                * min(1, 2 * (1 - step / (steps + 1)))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, grad in model.gradients(
                Bags.join([bags[i] for i in batch_idx]), labels[batch_idx]
            ).items():
                grad = grad + WEIGHT_DECAY * model.weights[name]
                moment1[name] += 0.1 * (grad - moment1[name])
                moment2[name] += 0.001 * (grad**2 - moment2[name])
                model.weights[name] -= (
                    lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )
        return model

    @classmethod
    def _untrained(
        cls, bags: list[np.ndarray], rng: np.random.Generator
    ) -> "AttentionModel":
        shapes = {
            "encoder": (NUM_FEATURES, HIDDEN_UNITS),
            "content": (HIDDEN_UNITS, ATTENTION_UNITS),
            "gate": (HIDDEN_UNITS, ATTENTION_UNITS),
            "attention": (ATTENTION_UNITS,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "encoder_bias": np.zeros(HIDDEN_UNITS),
            "output": np.zeros(HIDDEN_UNITS),
            "bias": np.zeros(1),
        }
        mean = np.zeros(NUM_FEATURES)
        scale = np.ones(NUM_FEATURES)
        if bags:
            # Leave the word frequencies unscaled, so that they only matter when many labels support them.
            style = np.concatenate([bag[:, :NUM_STYLE_FEATURES] for bag in bags])
            mean[:NUM_STYLE_FEATURES], scale[:NUM_STYLE_FEATURES] = (
                style.mean(axis=0),
                style.std(axis=0) + 0.05,
            )
        return cls(weights, mean, scale)

    def forward(self, bags: Bags) -> Activations:
        """Run a forward pass to score a batch of texts."""
        weights = self.weights
        offsets = sizes_to_offsets(bags.sizes)[:-1]
        inputs = (bags.passages - self.centre) / self.spread
        hidden = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(hidden @ weights["content"])
        gate = _sigmoid(hidden @ weights["gate"])
        attn_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, offsets).repeat(bags.sizes)
        )
        attention /= np.add.reduceat(attention, offsets).repeat(bags.sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, offsets)
        scores = _sigmoid(pooled @ weights["output"] + weights["bias"])
        return Activations(inputs, hidden, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each weight."""
        weights = self.weights
        inputs, hidden, content, gate, attention, pooled, scores = self.forward(bags)
        d_logit = (scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["output"]).repeat(bags.sizes, axis=0)
        d_attn_logits = attention * (
            d_pooled * (hidden - pooled.repeat(bags.sizes, axis=0))
        ).sum(axis=1)
        d_gated = np.outer(d_attn_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_hidden = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoded = d_hidden * (1 - hidden**2)
        return {
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": hidden.T @ d_content,
            "gate": hidden.T @ d_gate,
            "attention": (content * gate).T @ d_attn_logits,
            "output": pooled.T @ d_logit,
            "bias": d_logit.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
