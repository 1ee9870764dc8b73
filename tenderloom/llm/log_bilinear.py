"""A log-bilinear language model with a class-factored output, trained by noise-contrastive estimation (NCE).

The model (Mnih and Teh, 2012) predicts a vector as a position-weighted sum of the embeddings of the preceding units,
and scores a candidate by its dot product with that prediction. The output is factored into a class and a member of
that class (Baltescu and Blunsom, 2015), so exact normalization needs only two small softmaxes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tenderloom.llm.hashing import lengths_to_offsets, segment_ids, positions_in_segment

_TRAINING_BUNDLE = 64
_SCORING_BUNDLE = 256
_BUNDLES_AT_ONCE = 8
_MASKED_LOGIT = -1e30


@dataclass(frozen=True)
class ModelConfig:
    """Architecture and training hyperparameters for a model with ``branching ** 2`` output units."""

    branching: int = 64
    dimensions: int = 16
    context: int = 3
    noise_samples: int = 8
    learning_rate: float = 0.1
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 2:
            raise ValueError("The number of dimensions must be even")

    @property
    def units(self) -> int:
        """The number of units, also used as the padding ID for positions before the start of a text."""
        return self.branching**2

    def initial_state(self) -> np.ndarray:
        """Return the stacked input embeddings, position weights and output embeddings, then their AdaGrad accumulators.

        Output embeddings are initialized to zero, so the untrained model equals the unigram model.
        """
        inputs = np.random.default_rng(self.seed).normal(
            0, 0.05, (self.units + 1, self.dimensions)
        )
        outputs = np.zeros((self.branching + self.units, self.dimensions))
        parameters = np.vstack(
            [inputs, np.ones((self.context, self.dimensions)), outputs]
        )
        return np.vstack([parameters, np.ones_like(parameters)]).astype(np.float32)


class _NodeBatches(NamedTuple):
    """Class and member targets, grouped into fixed-size batches of one node each for batched matrix multiplication.

    Node 0 predicts the class, and node ``c + 1`` the member of class ``c``. Padding uses the token index one past
    the last. In the flattened batches, token ``t`` has its class target at index ``t`` and its member target at
    ``member_cells[t]``.
    """

    nodes: np.ndarray
    tokens: np.ndarray
    choices: np.ndarray
    member_cells: np.ndarray


class LogBilinearModel:
    """A model initialized from ``state``. The smoothed ``unit_counts`` define its prior and its noise distribution."""

    def __init__(self, shape: ModelConfig, state: np.ndarray, unit_counts: np.ndarray):
        self._shape, self.state = shape, state.copy()
        self._parameters, self._squares = np.split(self.state, 2)
        split_points = [shape.units + 1, shape.units + 1 + shape.context]
        self._inputs, self._positions, self._outputs = np.split(
            self._parameters, split_points
        )
        member_counts = unit_counts.reshape(shape.branching, shape.branching)
        node_counts = np.vstack([member_counts.sum(axis=1), member_counts])
        priors = node_counts / np.maximum(node_counts.sum(axis=1, keepdims=True), 1)
        self._noise_bounds = priors.cumsum(axis=1)[:, :-1]
        self._log_priors = np.log(
            priors, where=priors > 0, out=np.full_like(priors, _MASKED_LOGIT)
        ).astype(np.float32)

    def log_probabilities(self, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the normalized natural log probability of each unit given its row of ``contexts``."""
        predicted = self._predict(self._embed(contexts))
        batches = self._bundle(units, _SCORING_BUNDLE)
        outputs = self._outputs.reshape(
            -1, self._shape.branching, self._shape.dimensions
        )
        log_probs = np.empty(batches.tokens.shape, np.float32)
        for start in range(0, len(log_probs), _BUNDLES_AT_ONCE):
            nodes, tokens, targets = (
                array[start : start + _BUNDLES_AT_ONCE] for array in batches[:3]
            )
            logits = outputs[nodes] @ predicted.take(tokens, axis=0).transpose(0, 2, 1)
            logits += self._log_priors[nodes, :, None]
            logits -= logits.max(axis=1, keepdims=True)
            target_logits = np.take_along_axis(logits, targets[:, None], axis=1)[:, 0]
            log_probs[start : start + _BUNDLES_AT_ONCE] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=1)
            )
        return log_probs.ravel()[: len(units)] + log_probs.ravel()[batches.member_cells]

    def learn(
        self, contexts: np.ndarray, units: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Take one AdaGrad step on the NCE objective, sharing noise samples within each node batch."""
        config = self._shape
        embedded = self._embed(contexts)
        batches = self._bundle(units, _TRAINING_BUNDLE)
        predicted = self._predict(embedded).take(batches.tokens, axis=0)
        quantiles = (
            np.arange(config.noise_samples) + rng.random((len(predicted), 1))
        ) / config.noise_samples
        noise = (quantiles[:, :, None] >= self._noise_bounds[batches.nodes, None]).sum(
            axis=2
        )
        true_rows, noise_rows = (
            batches.nodes[:, None] * config.branching + ids
            for ids in (batches.choices, noise)
        )
        true_vectors = self._outputs.take(true_rows, axis=0)
        noise_vectors = self._outputs.take(noise_rows, axis=0)

        # The noise distribution equals the prior, so the two cancel in the NCE log odds. Padding predicts zero.
        true_errors = (
            1
            - self._seems_true(np.einsum("btd,btd->bt", predicted, true_vectors))[
                :, :, None
            ]
        )
        noise_errors = -self._seems_true(predicted @ noise_vectors.transpose(0, 2, 1))
        output_grad = _scatter_add_rows(
            true_rows, true_errors * predicted, len(self._outputs)
        )
        output_grad += _scatter_add_rows(
            noise_rows, noise_errors.transpose(0, 2, 1) @ predicted, len(self._outputs)
        )
        hidden_grad = (
            true_errors * true_vectors + noise_errors @ noise_vectors
        ).reshape(-1, config.dimensions)
        hidden_grad = hidden_grad[: len(units)] + hidden_grad.take(
            batches.member_cells, axis=0
        )
        input_grad = _scatter_add_rows(
            contexts.T, hidden_grad * self._positions[:, None], len(self._inputs)
        )

        gradient = np.vstack(
            [input_grad, np.einsum("ptd,td->pd", embedded, hidden_grad), output_grad]
        )
        self._squares += gradient * gradient
        self._parameters += config.learning_rate * gradient / np.sqrt(self._squares)

    def _seems_true(self, scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (scores - np.log(np.float32(self._shape.noise_samples))) / 2
        )

    def _embed(self, contexts: np.ndarray) -> np.ndarray:
        return self._inputs.take(contexts.T, axis=0)

    def _predict(self, embedded: np.ndarray) -> np.ndarray:
        return np.pad(
            np.einsum("ptd,pd->td", embedded, self._positions), ((0, 1), (0, 0))
        )

    def _bundle(self, units: np.ndarray, batch_size: int) -> _NodeBatches:
        classes, members = np.divmod(units, self._shape.branching)
        class_order = np.argsort(classes.astype(np.int16), kind="stable")
        counts = np.append(
            len(units), np.bincount(classes, minlength=self._shape.branching)
        )
        batch_offsets = lengths_to_offsets(-(-counts // batch_size))
        padded_size = batch_offsets[-1] * batch_size
        member_idx = np.empty(len(units), np.int64)
        member_idx[class_order] = np.repeat(
            batch_offsets[1:-1] * batch_size, counts[1:]
        ) + positions_in_segment(lengths_to_offsets(counts[1:]))
        tokens = np.full(padded_size, len(units))
        targets = np.zeros(padded_size, np.int64)
        tokens[: len(units)] = tokens[member_idx] = np.arange(len(units))
        targets[: len(units)], targets[member_idx] = classes, members
        return _NodeBatches(
            segment_ids(batch_offsets),
            tokens.reshape(-1, batch_size),
            targets.reshape(-1, batch_size),
            member_idx,
        )


def _scatter_add_rows(
    row_ids: np.ndarray, vectors: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``vectors`` by ``row_ids`` into a matrix with ``num_rows`` rows.

    The cost of ``np.add.at`` is per element, so adjacent floats are added as one complex number.
    """
    num_pairs = vectors.shape[-1] // 2
    sums = np.zeros(num_rows * num_pairs, np.complex64)
    np.add.at(
        sums,
        (row_ids.reshape(-1, 1) * num_pairs + np.arange(num_pairs)).ravel(),
        vectors.ravel().view(np.complex64),
    )
    return sums.view(np.float32).reshape(num_rows, -1)
