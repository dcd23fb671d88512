"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of the feature weights of the blocks labelled 1, plus a
transition weight for each adjacent pair. The transition weight depends on both labels and on
whether the second block `continues` the first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from macropanel.llm.html_blocks import Block
from macropanel.llm.optimize import minimize

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with feature `weights` and `transitions[continues][previous label][label]`."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, blocks: Sequence[Block]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm.

        Ties resolve to label 0, which is also the label of the virtual start state.
        """
        best_0, best_1, backpointers = 0.0, -np.inf, []
        for block in blocks:
            (trans_00, trans_01), (trans_10, trans_11) = self.transitions[
                block.continues
            ]
            score = sum(self.weights.get(feature, 0.0) for feature in block.features)
            to_0 = (best_0 + trans_00, best_1 + trans_10)
            to_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            best_0, best_1 = max(to_0), max(to_1) + score
        labels = [best_1 > best_0]
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return labels[-2::-1]


def fit(
    sequences: Sequence[Sequence[Block]], label_sequences: Sequence[Sequence[bool]]
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood.

    Gradients come from the forward-backward algorithm. All sequences are concatenated into one
    array, so each step is vectorised over the same position in every sequence.
    """
    blocks = [block for seq in sequences for block in seq]
    feature_names = sorted({feature for block in blocks for feature in block.features})
    feature_index = {name: column for column, name in enumerate(feature_names)}
    columns = np.array(
        [feature_index[name] for block in blocks for name in block.features], int
    )
    rows = np.repeat(
        np.arange(len(blocks)), [len(block.features) for block in blocks] or 0
    )
    continues = np.array([block.continues for block in blocks], int)
    labels = np.array([label for seq in label_sequences for label in seq], int)
    positions = np.array(
        [position for seq in sequences for position in range(len(seq))], int
    )
    step_indices = [
        np.flatnonzero(positions == i) for i in range(1, positions.max(initial=0) + 1)
    ]

    observed = np.zeros((len(blocks), 2, 2))
    observed[np.arange(len(blocks)), np.roll(labels, 1) * (positions > 0), labels] = 1

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = params[-8:].reshape(2, 2, 2)[continues]
        potentials[:, :, 1] += np.bincount(rows, params[columns], len(blocks))[:, None]
        alpha = np.tile([0.0, -np.inf], (len(blocks), 1))
        beta = np.zeros((len(blocks), 2))
        for idx in step_indices:
            alpha[idx] = np.logaddexp.reduce(
                alpha[idx - 1, :, None] + potentials[idx - 1], axis=1
            )
        for idx in reversed(step_indices):
            beta[idx - 1] = np.logaddexp.reduce(
                potentials[idx] + beta[idx, None, :], axis=2
            )
        log_joint = alpha[:, :, None] + potentials + beta[:, None, :]
        log_z = np.logaddexp.reduce(log_joint.reshape(-1, 4), axis=1)

        residuals = np.exp(log_joint - log_z[:, None, None]) - observed
        weight_grad = np.bincount(
            columns, residuals[:, :, 1].sum(axis=1)[rows], len(feature_names)
        )
        transition_grads = [
            residuals[continues == flag].sum(axis=0).ravel() for flag in (0, 1)
        ]
        loss = log_z[positions == 0].sum() - (potentials * observed).sum()
        gradient = np.concatenate([weight_grad, *transition_grads])
        return loss + _L2_PENALTY / 2 * params @ params, gradient + _L2_PENALTY * params

    solution = minimize(objective, np.zeros(len(feature_names) + 8), tolerance=1e-3)
    return LinearChainCRF(
        dict(zip(feature_names, solution[:-8].tolist())),
        solution[-8:].reshape(2, 2, 2).tolist(),
    )
