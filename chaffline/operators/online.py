"""Incrementally update a logistic model from a batch of new examples, without rereading old ones.

The Hessian of the loss on earlier examples is stored alongside the weights and defines a quadratic
penalty. An update minimises the batch loss plus that penalty, which approximates a full refit. The
stored Hessian decays exponentially, so the model keeps adapting to new kinds of spam.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from chaffline.operators.blocks import ExampleBlocks
from chaffline.operators.newton import Problem, evaluate, minimise
from chaffline.operators.scoring import LinearModel


@dataclass(frozen=True)
class OnlineUpdateConfig:
    """Hyperparameters that control how quickly the model adapts.

    ``inertia`` is the regularisation strength: it weights the squared change in a typical word's
    score against the total batch loss, so that a few examples cannot change the model drastically.
    ``half_life`` is the number of newer examples after which an example's weight is halved.
    """

    inertia: float = 5.0
    half_life: float = 100_000


@dataclass(frozen=True)
class UpdateResult:
    """The updated model, its Hessian (``evidence``), and the mean batch loss before and after."""

    model: LinearModel
    evidence: np.ndarray
    loss_before: float
    loss_after: float


def update_model(
    model: LinearModel,
    prior_hessian: np.ndarray,
    blocks: ExampleBlocks,
    n_examples: int,
    mean_square: float,
    config: OnlineUpdateConfig = OnlineUpdateConfig(),
) -> UpdateResult:
    """Update the model from a batch of example blocks, which may contain only one class.

    ``prior_hessian`` is the previous update's ``evidence``, or all zeros for the first update.
    ``mean_square`` is the mean squared value of the word vectors, and makes ``config`` independent
    of their scale.
    """
    regularisation = config.inertia * np.diag([1.0] + [mean_square] * blocks.width)
    decayed_hessian = prior_hessian * 0.5 ** (n_examples / config.half_life)
    initial_coefficients = np.r_[model.intercept, model.weights]
    problem = Problem(
        initial_coefficients, regularisation + decayed_hessian, np.zeros(blocks.width)
    )

    (before,) = evaluate(blocks, [(problem, initial_coefficients)])
    (after,) = minimise(blocks, [problem], [before])
    intercept, *weights = after.coefficients.tolist()
    return UpdateResult(
        LinearModel(intercept, tuple(weights)),
        after.hessian - regularisation,
        before.loss / n_examples,
        after.loss / n_examples,
    )
