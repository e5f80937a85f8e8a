"""A linear-chain conditional random field with two states, for long batches of sequences.

All sequences of a batch lie in one array. The forward and backward passes are products of
2 x 2 matrices, so they run over many stretches side by side instead of step by step: first each
stretch's product, then the states at the stretches' borders, then the steps within.
"""

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Weights of features for state 1 against state 0, and of staying in a state."""

    weights: np.ndarray
    stay: np.ndarray

    def marginals(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of state 1 at each position; `first` marks where sequences begin."""
        return _marginals(scores, first, self.stay)[0]


def _pass(on: np.ndarray, moves: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the normalised state vector that reaches it, its own score included.

    on: factor of state 1 relative to state 0. moves: 2 x 2 transition factors. cut: positions
    where a new sequence begins, which forget what came before.
    """
    n = len(on)
    width = max(1, int(np.ceil(np.sqrt(n))))
    pad = -n % width
    on = np.pad(on, (0, pad), constant_values=1.0).reshape(-1, width).T
    cut = np.pad(cut, (0, pad), constant_values=True).reshape(-1, width).T

    def step(a, b, k):
        a, b = np.where(cut[k], 1.0, a * moves[0, 0] + b * moves[1, 0]), np.where(
            cut[k], 1.0, a * moves[0, 1] + b * moves[1, 1]
        )
        b = b * on[k]
        total = a + b
        return a / total, b / total, total

    stretches = on.shape[1]
    products = []
    for a, b in ((1.0, 0.0), (0.0, 1.0)):
        a, b, size = np.full(stretches, a), np.full(stretches, b), np.zeros(stretches)
        for k in range(width):
            a, b, total = step(a, b, k)
            size += np.log(total)
        products.append((a, b, size))
    (a0, b0, s0), (a1, b1, s1) = products
    most = np.maximum(s0, s1)
    w0, w1 = np.exp(s0 - most), np.exp(s1 - most)
    starts = np.full((2, stretches), 0.5)
    for i in range(1, stretches):
        x, y = starts[0, i - 1] * w0[i - 1], starts[1, i - 1] * w1[i - 1]
        a, b = x * a0[i - 1] + y * a1[i - 1], x * b0[i - 1] + y * b1[i - 1]
        starts[:, i] = a / (a + b), b / (a + b)
    a, b = starts
    out = np.empty((2, width, stretches))
    for k in range(width):
        a, b, _ = step(a, b, k)
        out[:, k] = a, b
    return out[0].T.ravel()[:n], out[1].T.ravel()[:n]


def _marginals(scores: np.ndarray, first: np.ndarray, stay: np.ndarray):
    """Marginals of state 1, and the forward and backward vectors they come from."""
    on = np.exp(np.clip(scores, -30, 30))
    moves = np.exp(np.array([[stay[0], 0.0], [0.0, stay[1]]]))
    f0, f1 = _pass(on, moves, first)
    last = np.append(first[1:], True)
    b0, b1 = (x[::-1] for x in _pass(on[::-1], moves.T, last[::-1]))
    p0, p1 = f0 * b0, f1 * b1 / on
    return p1 / (p0 + p1), (f0, f1, b0, b1, moves)


def fit(
    features: np.ndarray, n_features: int, labels: np.ndarray, first: np.ndarray,
    rounds: int = 60, rate: float = 0.3, penalty: float = 1e-6,
) -> Chain:
    """Weights that make the labels likely, by Adam on the exact gradient.

    features: for each position, the numbers of the features that are present there.
    """
    chain = Chain(np.zeros(n_features), np.zeros(2))
    follows = ~first[1:]
    stays = np.array([np.sum(follows & (labels[1:] == s) & (labels[:-1] == s)) for s in (0, 1)])
    seen = np.bincount(features.ravel(), np.repeat(labels, features.shape[1]), n_features)
    state = [np.zeros(n_features + 2), np.zeros(n_features + 2)]
    for i in range(1, rounds + 1):
        scores = chain.weights[features].sum(1)
        p, (f0, f1, b0, b1, moves) = _marginals(scores, first, chain.stay)
        expected = np.bincount(features.ravel(), np.repeat(p, features.shape[1]), n_features)
        pairs = np.stack([
            f0[:-1] * moves[0, 0] * b0[1:], f1[:-1] * moves[1, 1] * b1[1:],
            f0[:-1] * moves[0, 1] * b1[1:], f1[:-1] * moves[1, 0] * b0[1:],
        ])
        likely = (pairs[:2] / pairs.sum(0))[:, follows].sum(1)
        slope = np.concatenate([seen - expected, stays - likely]) / len(labels)
        slope[:n_features] -= penalty * chain.weights
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        move = rate * (state[0] / (1 - 0.9**i)) / (np.sqrt(state[1] / (1 - 0.99**i)) + 1e-9)
        chain.weights += move[:n_features]
        chain.stay += move[n_features:]
    return chain


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant's first, by Newton's method."""
    x = np.column_stack([np.ones(len(inputs)), inputs])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(inputs, weights)
        slope = x.T @ (labels - p) - 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def logistic(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + inputs @ weights[1:], -30, 30)))
