"""Adam optimizer (Kingma and Ba, 2015) for training the small neural networks."""

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def minimize(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with Adam, decaying the learning ``rate`` linearly to zero."""
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, num_steps + 1):
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = rate * (1 - (step - 1) / num_steps) * bias_correction
        for weight, gradient, (mean, mean_sq) in zip(
            weights, gradient_fn(), moments, strict=True
        ):
            mean += (1 - _MEAN_DECAY) * (gradient - mean)
            mean_sq += (1 - _SQUARE_DECAY) * (gradient**2 - mean_sq)
            weight -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
