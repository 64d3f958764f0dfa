"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

import numpy as np

LANE_LENGTH = 96
TOLERANCE = 1e-6


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each label at each position, and the expected transition counts.

    ``scores`` has one row per label and one column per position in the concatenated sequences, delimited by ``offsets``.
    ``transitions[a, b]`` is the score of label ``b`` following label ``a``.
    """
    potentials = np.exp(np.maximum(scores - scores.max(0), -30))
    transition_weights = np.exp(transitions - transitions.max()).astype(scores.dtype)
    is_boundary = np.zeros(scores.shape[1] + 1, bool)
    is_boundary[offsets] = True
    alpha = potentials * _compute_forward_messages(
        potentials, is_boundary[:-1], transition_weights.T
    )
    beta = _compute_forward_messages(
        potentials[:, ::-1], is_boundary[:0:-1], transition_weights
    )[:, ::-1]
    marginals = alpha * beta
    marginals /= marginals.sum(0)

    left = alpha[:, :-1]
    right = (potentials * beta)[:, 1:]
    scale = ~is_boundary[1:-1] / (left * (transition_weights @ right)).sum(0)
    return marginals, transition_weights * ((left * scale) @ right.T)


def _compute_forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, transition_weights: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from the preceding positions in its sequence.

    Iterating over one long text does not vectorize, so positions are split into equal-length lanes processed in
    lockstep. Each lane starts from an initial guess and is rerun from the previous lane's final message until
    convergence. The effect of the initial guess decays quickly, so a rerun usually stops after a few steps.
    """
    num_labels, num_positions = potentials.shape
    padding = -num_positions % LANE_LENGTH
    num_lanes = (num_positions + padding) // LANE_LENGTH
    padded = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    step_potentials = np.ascontiguousarray(
        padded.reshape(num_labels, num_lanes, LANE_LENGTH).transpose(2, 0, 1)
    )
    reset_mask = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(num_lanes, LANE_LENGTH)
        .T
    )
    messages = np.full_like(step_potentials, np.inf)
    message = np.ones((num_labels, num_lanes), potentials.dtype)
    while True:
        for step in range(LANE_LENGTH):
            message[:, reset_mask[step]] = 1
            if (np.abs(message - messages[step]) <= TOLERANCE * message).all():
                return messages.transpose(1, 2, 0).reshape(
                    num_labels, num_positions + padding
                )[:, :num_positions]
            messages[step] = message
            message = transition_weights @ (message * step_potentials[step])
            message /= message.sum(0)
        message = np.roll(message, 1, axis=1)
