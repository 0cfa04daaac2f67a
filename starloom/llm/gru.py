"""A bidirectional GRU (Cho et al., 2014) that predicts a label for every input symbol.

Inputs are time-major arrays of shape (time, batch), so each time step takes one matrix
multiplication for the whole batch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


class GruLayer(NamedTuple):
    """One GRU direction. ``embedding`` and ``recurrent`` stack update, reset, candidate on axis 0."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray

    def read(self, symbols: np.ndarray) -> Iterator[_StepCache]:
        state = np.zeros((symbols.shape[1], self.output.shape[1]), self.output.dtype)
        for step_input in symbols:
            input_proj = self.embedding.take(step_input, axis=1)
            state_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += state_proj[:2]
            # Compute the sigmoid via tanh, the fastest form in NumPy.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates
            candidate += reset * state_proj[2]
            np.tanh(candidate, out=candidate)
            next_state = state - candidate
            next_state *= update
            next_state += candidate
            yield _StepCache(state, update, reset, state_proj[2], candidate, next_state)
            state = next_state

    def gradients(
        self, symbols: np.ndarray, steps: list[_StepCache], d_logits: np.ndarray
    ) -> Self:
        """Backpropagate through time, given the logit gradients ``d_logits`` at every step."""
        cache = _StepCache(*map(np.stack, zip(*steps, strict=True)))
        d_candidate = (1 - cache.update) * (1 - cache.proposal**2)
        d_update = (
            (cache.before - cache.proposal) * 2 * cache.update * (1 - cache.update)
        )
        d_reset = d_candidate * cache.recalled * 2 * cache.reset * (1 - cache.reset)
        d_state_proj = np.stack([d_update, d_reset, d_candidate * cache.reset])

        d_state = d_logits.mT @ self.output
        for step in range(len(steps) - 1, 0, -1):
            d_via_gates = (d_state_proj[:, step] * d_state[step]) @ self.recurrent.mT
            d_state[step - 1] += d_state[step] * cache.update[step] + d_via_gates.sum(0)

        hidden_size = d_state.shape[-1]
        d_input_proj = (np.stack([d_update, d_reset, d_candidate]) * d_state).reshape(
            3, -1
        )
        indices = (
            symbols.reshape(-1, 1) * hidden_size + np.arange(hidden_size)
        ).ravel()
        d_embedding = [
            np.bincount(indices, grad, self.embedding[0].size) for grad in d_input_proj
        ]
        return type(self)(
            np.reshape(d_embedding, self.embedding.shape),
            (cache.before.mT @ (d_state_proj * d_state)).sum(1),
            (d_logits @ cache.after).sum(0),
        )


@dataclass(frozen=True)
class BidirectionalGru:
    """Forward and backward GRU layers with a softmax output over both hidden states."""

    forward: GruLayer
    backward: GruLayer
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        vocab_size: int,
        hidden_size: int,
        num_labels: int,
        rng: np.random.Generator,
    ) -> Self:
        def init_layer() -> GruLayer:
            shapes = (
                (3, vocab_size, hidden_size),
                (3, hidden_size, hidden_size),
                (num_labels, hidden_size),
            )
            weights = [
                rng.normal(0, 0.5 / np.sqrt(hidden_size), shape) for shape in shapes
            ]
            # Bias the update gate toward the previous state to limit vanishing gradients early on.
            weights[0][0] += 0.75
            return GruLayer(*(weight.astype(np.float32) for weight in weights))

        return cls(init_layer(), init_layer(), np.zeros((num_labels, 1), np.float32))

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as ``gradients``."""
        return [*self.forward, *self.backward, self.bias]

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (time, label, batch)."""
        return self._softmax(
            self.forward.read(symbols), self.backward.read(symbols[::-1])
        )

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray, mask: np.ndarray
    ) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients over steps in ``mask``, given a label per sequence."""
        fwd_steps = list(self.forward.read(symbols))
        bwd_steps = list(self.backward.read(symbols[::-1]))
        d_logits = self._softmax(fwd_steps, bwd_steps)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= mask[:, None, :] / mask.sum()
        return [
            *self.forward.gradients(symbols, fwd_steps, d_logits),
            *self.backward.gradients(symbols[::-1], bwd_steps, d_logits[::-1]),
            d_logits.sum((0, 2))[:, None],
        ]

    def _softmax(
        self, fwd_steps: Iterable[_StepCache], bwd_steps: Iterable[_StepCache]
    ) -> np.ndarray:
        logits = np.stack([self.forward.output @ step.after.T for step in fwd_steps])
        logits += np.stack([self.backward.output @ step.after.T for step in bwd_steps])[
            ::-1
        ]
        logits += self.bias
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(1, keepdims=True)
        return logits
