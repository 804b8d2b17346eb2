"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

_CALIBRATION_FRACTION = 0.15
_TEMPERATURES = np.geomspace(0.5, 8, 49)
_BATCH_SIZE = 256
_WEIGHT_DECAY = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def optimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place using Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


@dataclass(frozen=True)
class TwoLayerNetwork:
    """A binary classifier with mean-centred inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_units: int = 32,
        steps: int = 1500,
    ) -> "TwoLayerNetwork":
        """Train on pre-shuffled rows, holding out the first 15% to calibrate the temperature.

        Training is deterministic. With no rows, the network always predicts 0.5.
        """
        rng = np.random.default_rng(0)
        n_features = inputs.shape[1]
        network = cls(
            centre=inputs.sum(axis=0) / max(len(inputs), 1),
            hidden_weights=rng.normal(
                0, n_features**-0.5, (n_features, hidden_units)
            ).astype(np.float32),
            hidden_bias=np.zeros(hidden_units, np.float32),
            output_weights=np.zeros(hidden_units, np.float32),
            output_bias=np.zeros(1, np.float32),
        )
        if not len(inputs):
            return network

        n_holdout = int(_CALIBRATION_FRACTION * len(inputs))

        def compute_batch_gradients() -> Sequence[np.ndarray]:
            indices = rng.integers(n_holdout, len(inputs), _BATCH_SIZE)
            return network._gradients(
                inputs[indices], labels[indices].astype(np.float32)
            )

        optimise_with_adam(
            network._parameters, compute_batch_gradients, steps, rate=0.01
        )
        if not n_holdout:
            return network
        margins = network._logits(inputs[:n_holdout]) * (2 * labels[:n_holdout] - 1)
        losses = np.logaddexp(0, -margins / _TEMPERATURES[:, None]).sum(axis=1)
        return replace(network, temperature=float(_TEMPERATURES[losses.argmin()]))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self._logits(inputs.astype(np.float64)) / self.temperature)

    @property
    def _parameters(self) -> Sequence[np.ndarray]:
        return (
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        )

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(
            (inputs - self.centre) @ self.hidden_weights + self.hidden_bias, 0
        )

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._hidden(inputs) @ self.output_weights + self.output_bias

    def _gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> Sequence[np.ndarray]:
        hidden = self._hidden(inputs)
        errors = (
            sigmoid(hidden @ self.output_weights + self.output_bias) - labels
        ) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return (
            (inputs - self.centre).T @ hidden_errors
            + _WEIGHT_DECAY * self.hidden_weights,
            hidden_errors.sum(axis=0),
            errors @ hidden + _WEIGHT_DECAY * self.output_weights,
            errors.sum(keepdims=True),
        )
