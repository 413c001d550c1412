"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window), so every operation is vectorized over windows.
The two directions are stacked on a separate axis and computed together.
"""

import numpy as np

Arrays = dict[str, np.ndarray]

# Probability that a negative example is labelled positive. Modelling this noise keeps training
# from overfitting to mislabelled texts.
LABEL_NOISE_RATE = 0.01

# A bag's logit increases by this much when its number of equal-scoring windows is multiplied by e.
_POOLING_TEMPERATURE = 4.0
# Most windows are negative, so initialize the output bias toward the negative class.
_INITIAL_BIAS = -1.5


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def pool_bag_logits(logits: np.ndarray, bag_ids: np.ndarray) -> np.ndarray:
    """Pool window logits per bag with log-sum-exp: one high logit suffices, lower ones add up."""
    return _POOLING_TEMPERATURE * np.log(
        np.bincount(bag_ids, np.exp(logits.astype(np.float64)))
    )


class AttentiveBiGru:
    """Bidirectional GRU that maps each window of feature vectors to a single logit."""

    def __init__(self, weights: Arrays) -> None:
        self.weights = weights
        self.hidden = len(weights["query"])

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "AttentiveBiGru":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        weights = {
            "input": init_weights(2, 3 * hidden_size, input_size),
            "recurrent": init_weights(2, 3 * hidden_size, hidden_size),
            "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
            "key": init_weights(hidden_size, 2 * hidden_size),
            "query": init_weights(hidden_size),
            "output": init_weights(2 * hidden_size),
            "offset": np.full(1, _INITIAL_BIAS, np.float32),
        }
        return cls(weights)

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one logit per window, attending only to the non-padding steps set in ``mask``."""
        return self._pool(self._states(inputs), mask)[0]

    def gradients(
        self,
        inputs: np.ndarray,
        mask: np.ndarray,
        labels: np.ndarray,
        bag_ids: np.ndarray,
    ) -> tuple[Arrays, np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the weights and inputs.

        ``labels`` has one entry per bag, and ``bag_ids`` maps each window to its bag.
        """
        weights, cache = self.weights, []
        states = self._states(inputs, cache)
        logits, keys, attention, pooled = self._pool(states, mask)

        bag_logits = pool_bag_logits(logits, bag_ids)
        pool_grads = _POOLING_TEMPERATURE * np.exp(
            logits - bag_logits[bag_ids] / _POOLING_TEMPERATURE
        )
        probs = sigmoid(bag_logits)
        soft_labels = (
            labels * probs / (LABEL_NOISE_RATE + (1 - LABEL_NOISE_RATE) * probs)
        )
        d_logits = (pool_grads * (probs - soft_labels)[bag_ids] / len(labels)).astype(
            inputs.dtype
        )
        d_pooled = np.outer(weights["output"], d_logits)
        d_scores = attention * ((states - pooled) * d_pooled).sum(axis=1)
        d_keys = d_scores[:, None] * weights["query"][:, None] * (1 - keys**2)
        d_states = attention[:, None] * d_pooled + weights["key"].T @ d_keys
        d_input_proj, d_state_proj, prev_states = self._through_time(d_states, cache)
        d_inputs = weights["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ np.stack([inputs, inputs[::-1]], axis=1).mT).sum(
                axis=0
            ),
            "recurrent": (d_state_proj @ prev_states.mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "key": (d_keys @ states.mT).sum(axis=0),
            "query": (keys * d_scores[:, None]).sum(axis=(0, 2)),
            "output": pooled @ d_logits,
            "offset": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _states(self, inputs: np.ndarray, cache: list | None = None) -> np.ndarray:
        weights, size = self.weights, self.hidden
        num_steps, _, num_windows = inputs.shape
        states = np.empty((num_steps, 2 * size, num_windows), inputs.dtype)
        state = np.zeros((2, size, num_windows), inputs.dtype)
        for step in range(num_steps):
            input_proj = weights["input"] @ inputs[[step, ~step]] + weights["bias"]
            state_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, size:] + state_proj[:, size:])
            reset = gates[:, :size]
            update = gates[:, size:]
            recurrent_term = state_proj[:, :size]
            candidate = np.tanh(input_proj[:, :size] + reset * recurrent_term)
            if cache is not None:
                cache.append((state, reset, update, recurrent_term, candidate))
            state = candidate + update * (state - candidate)
            states[step, :size], states[~step, size:] = state
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        keys = np.tanh(self.weights["key"] @ states)
        scores = np.where(mask, self.weights["query"] @ keys, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,thn->hn", attention, states)
        return (
            self.weights["output"] @ pooled + self.weights["offset"],
            keys,
            attention,
            pooled,
        )

    def _through_time(self, d_states: np.ndarray, cache: list) -> list[np.ndarray]:
        """Backpropagate through time.

        Returns the input projection gradient, state projection gradient and previous hidden state
        for each step.
        """
        size, step_results, d_state = self.hidden, [], 0
        for step in reversed(range(len(cache))):
            state, reset, update, recurrent_term, candidate = cache[step]
            d_state = d_state + np.stack(
                [d_states[step, :size], d_states[~step, size:]]
            )
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_state_proj = np.concatenate(
                [d_candidate * reset, d_reset, d_update], axis=1
            )
            step_results.append(
                (
                    np.concatenate([d_candidate, d_reset, d_update], axis=1),
                    d_state_proj,
                    state,
                )
            )
            d_state = d_state * update + self.weights["recurrent"].mT @ d_state_proj
        return [np.stack(parts) for parts in zip(*reversed(step_results))]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with decoupled weight decay.

    Updates ``weights`` in place. The learning rate decays linearly to zero over ``total_steps``.
    """

    def __init__(
        self,
        weights: Arrays,
        learning_rate: float,
        weight_decay: float,
        total_steps: int,
    ) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._decay = weight_decay
        self._steps, self._planned = 0, total_steps
        self._mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self._square = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Arrays) -> None:
        learning_rate = self._rate * (1 - self._steps / self._planned)
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.001 * (gradient**2 - self._square[name])
            direction = (
                bias_correction
                * self._mean[name]
                / (np.sqrt(self._square[name]) + 1e-8)
            )
            self._weights[name] -= learning_rate * (
                direction + self._decay * self._weights[name]
            )
