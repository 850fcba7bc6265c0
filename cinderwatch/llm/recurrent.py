"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014).
Windows are batched along the last axis of every array, and both directions are computed together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Parameters, np.ndarray]]


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize each direction's update gate, reset gate and candidate weights, plus pooling and output weights."""
    parameters = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in parameters.items()}


def bias_toward_features(parameters: Parameters, features: list[int]) -> None:
    """Adjust the initial weights in place so high values of the input `features` increase attention and the logit."""
    hidden_size = parameters["recurrent"].shape[2]
    parameters["input"][:, 2 * hidden_size :, features] = 4 * parameters[
        "output"
    ].reshape(2, hidden_size, 1)
    parameters["attention"][:] = parameters["output"]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _run_bidirectional_gru(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return both directions' hidden states, shaped (step, 2 * hidden_size, window), and the backward function.

    Padded steps leave the hidden state unchanged.
    """
    hidden_size = parameters["recurrent"].shape[2]
    inputs, mask = _stack_bidirectional(inputs), _stack_bidirectional(
        mask[:, None].astype(inputs.dtype)
    )
    states = np.zeros((len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype)
    activations = []
    for step, state in enumerate(states[:-1]):
        input_proj = parameters["input"] @ inputs[step] + parameters["gate_bias"]
        hidden_proj = parameters["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update, reset, hidden_term = (
            gates[:, :hidden_size] * mask[step],
            gates[:, hidden_size:],
            hidden_proj[:, 2 * hidden_size :],
        )
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * hidden_term)
        states[step + 1] = state + update * (candidate - state)
        activations.append((update, reset, hidden_term, candidate))

    def backward(grad_states: np.ndarray) -> tuple[Parameters, np.ndarray]:
        grad_states = np.stack(
            [grad_states[:, :hidden_size], grad_states[::-1, hidden_size:]], axis=1
        )
        grad_input_proj = np.empty(
            (len(inputs), 2, 3 * hidden_size, inputs.shape[-1]), inputs.dtype
        )
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_state = np.zeros_like(states[0])
        for step, (update, reset, hidden_term, candidate) in reversed(
            list(enumerate(activations))
        ):
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = (
                grad_state * (candidate - states[step]) * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_term * reset * (1 - reset)
            np.concatenate(
                [grad_update, grad_reset, grad_candidate],
                axis=1,
                out=grad_input_proj[step],
            )
            np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset],
                axis=1,
                out=grad_hidden_proj[step],
            )
            grad_state = (
                grad_state * (1 - update)
                + parameters["recurrent"].mT @ grad_hidden_proj[step]
            )
        gradients = {
            "input": (grad_input_proj @ inputs.mT).sum(axis=0),
            "recurrent": (grad_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
        }
        grad_inputs = parameters["input"].mT @ grad_input_proj
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]

    return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1), backward


def window_logits(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Compute one logit per window of `inputs` (step, feature, window); `mask` (step, window) is false on padding.

    Also returns a backward function that maps logit gradients to parameter and input gradients.
    """
    states, gru_backward = _run_bidirectional_gru(parameters, inputs, mask)
    attention_scores = np.where(mask, parameters["attention"] @ states, -np.inf)
    attention_weights = np.exp(attention_scores - attention_scores.max(axis=0))
    attention_weights /= attention_weights.sum(axis=0)
    step_logits = parameters["output"] @ states
    pooled = (attention_weights * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        grad_step_logits = attention_weights * grad_logits.astype(
            attention_weights.dtype
        )
        grad_heads = np.stack(
            [grad_step_logits * (step_logits - pooled), grad_step_logits], axis=1
        )
        head_weights = np.stack([parameters["attention"], parameters["output"]], axis=1)
        gradients, grad_inputs = gru_backward(head_weights @ grad_heads)
        gradients["attention"], gradients["output"] = (grad_heads @ states.mT).sum(
            axis=0
        )
        gradients["output_bias"] = grad_logits.sum(keepdims=True)
        return gradients, grad_inputs

    return pooled + parameters["output_bias"], backward


class Adam:
    """Updates parameters in place (Kingma and Ba, "Adam: A Method for Stochastic Optimization", 2015)."""

    def __init__(self, parameters: Parameters):
        self._parameters = parameters
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._parameters[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denom
            )
