"""Document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. Passages are encoded and pooled with gated
attention, and the pooled vector is scored (Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance
Learning", 2018). A few informative passages can therefore determine the score.

Training uses whole bags, which never leave the executors, and federated averaging: bags are partitioned into
groups of bounded size, each group runs local steps from the same weights, and the results are averaged (McMahan
et al., "Communication-Efficient Learning of Deep Networks from Decentralized Data", 2017).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from ticklake.llm.passages import NUM_FEATURES, encode_passages
from ticklake.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    map_text_batches,
    lengths_to_offsets,
    offsets_to_run_indices,
    concat_ranges,
    limit_arrow_batch_bytes,
    select_texts,
)
from ticklake.sources.scratch import cached, materialize

HIDDEN, ATTENTION = 24, 12
ROUNDS = 5
STEPS_PER_ROUND = 160
BAGS_PER_STEP = 128
LEARNING_RATE = 0.01
# Precision of the Gaussian prior on the weights (L2 regularization). Its effect shrinks as the sample grows.
PRIOR_STRENGTH = 0.1
GROUP_BYTES = 8 * 1024 * 1024
Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class AttentionModel:
    """Network weights and input standardization parameters, a few kilobytes in total."""

    weights: Weights
    centre: np.ndarray
    scale: np.ndarray

    def score(
        self, offsets: np.ndarray, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of label 1 for each bag and the attention weight of each passage."""
        activations = forward(self.weights, self.scaled(passages), offsets)
        return activations["probability"], activations["attention"]

    def scaled(self, passages: np.ndarray) -> np.ndarray:
        return np.clip((passages - self.centre) / self.scale, -6, 6).astype(np.float64)


@dataclass(frozen=True)
class Bags:
    """Labelled bags, where bag ``i`` has passages ``offsets[i]:offsets[i + 1]`` and label ``targets[i]``."""

    offsets: np.ndarray
    passages: np.ndarray
    targets: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 10_000,
    group_bytes: int = GROUP_BYTES,
) -> AttentionModel:
    """Fit the model to ``labels`` (``doc_id`` and a ``quality`` of 0 or 1).

    Training uses all passages from at most ``sample_documents`` labelled documents, sampled by a hash of their
    ids. Each task holds about ``group_bytes`` of encoded passages. Null labels are ignored, and multiple labels
    for a document are averaged. If there are no labelled documents, the model scores every text 0.5.
    """
    targets = labels.filter(col("quality").isNotNull()).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    targets = targets.agg(avg("quality").alias("target")).join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    sampled_targets = targets.orderBy(xxhash64("doc_id"), "doc_id").limit(
        sample_documents
    )

    def encode_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, passages = encode_passages(batch["text"])
            bags = to_binary_array(offsets * NUM_FEATURES, passages)
            yield batch.select(["doc_id", "target"]).append_column("bag", bags)

    sampled_texts = select_texts(documents).join(broadcast(sampled_targets), "doc_id")
    encoded_bags = map_text_batches(
        sampled_texts, encode_bags, "doc_id long, target double, bag binary"
    )
    with limit_arrow_batch_bytes(documents.sparkSession):
        bags = materialize(
            encoded_bags.groupBy("doc_id", "target").agg(F.min("bag").alias("bag"))
        )
    num_bags, total_bytes = bags.agg(count("bag"), F.sum(octet_length("bag"))).first()
    weights = init_weights(np.random.default_rng(0), NUM_FEATURES)
    if not num_bags:
        return AttentionModel(weights, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES))

    num_groups = total_bytes // group_bytes + 1
    partitioned_bags = bags.withColumn(
        "group", pmod(xxhash64("doc_id"), lit(num_groups))
    ).repartition(num_groups, "group")
    with cached(partitioned_bags):
        num_passages, sums, sum_squares = _sum_over_groups(
            partitioned_bags, _compute_moments
        ).reshape(3, NUM_FEATURES)
        mean = sums / num_passages
        model = AttentionModel(
            weights,
            mean,
            np.sqrt(np.maximum(sum_squares / num_passages - mean**2, 0)) + 0.05,
        )
        for round_number in range(ROUNDS):
            averaged_weights = (
                _sum_over_groups(
                    partitioned_bags,
                    partial(
                        _train_local_round,
                        model,
                        round_number,
                        PRIOR_STRENGTH / num_bags,
                    ),
                )
                / num_bags
            )
            flat_params = np.split(
                averaged_weights, np.cumsum([value.size for value in weights.values()])
            )
            updated_weights = {
                name: param.reshape(value.shape)
                for (name, value), param in zip(weights.items(), flat_params)
            }
            model = replace(model, weights=updated_weights)
    return model


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``key_passage``, the index of the highest-attention passage.

    A document's score uses all of its passages and no other data. An empty or null text is treated as a bag
    with one empty passage. Rows are scored independently, so duplicate rows and null ids are passed through.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, passages = encode_passages(batch["text"])
            scores, attention = model.score(offsets, passages)
            key_passages = (
                np.lexsort((-attention, offsets_to_run_indices(offsets)))[offsets[:-1]]
                - offsets[:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores,
                    "key_passage": key_passages,
                }
            )

    return map_text_batches(
        select_texts(documents),
        score_batches,
        "doc_id long, score double, key_passage long",
    )


def _sum_over_groups(
    partitioned_bags: DataFrame, group_fn: Callable[[Bags], np.ndarray]
) -> np.ndarray:
    """Sum the vectors that ``group_fn`` returns for each group, using decimals so the result is order-independent."""

    def apply_to_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        offsets, data = flatten_bytes(rows["bag"])
        bags = Bags(
            offsets // (4 * NUM_FEATURES),
            data.view(np.float32).reshape(-1, NUM_FEATURES),
            rows["target"].to_numpy(),
        )
        vector = group_fn(bags)
        return pa.table({"place": np.arange(len(vector)), "value": vector})

    group_results = partitioned_bags.groupBy("group").applyInArrow(
        apply_to_group, "place long, value double"
    )
    totals = group_results.groupBy("place").agg(
        F.sum(col("value").cast("decimal(30, 12)")).cast("double").alias("value")
    )
    return totals.toArrow().sort_by("place")["value"].to_numpy()


def _compute_moments(bags: Bags) -> np.ndarray:
    passages = bags.passages.astype(np.float64)
    return np.concatenate([(passages**power).sum(axis=0) for power in range(3)])


def _train_local_round(
    model: AttentionModel, round_number: int, penalty: float, bags: Bags
) -> np.ndarray:
    """Run one round of Adam on the log loss and return the flattened weights multiplied by the number of bags.

    The learning rate decays linearly across all rounds.
    """
    rng = np.random.default_rng(round_number)
    num_bags = len(bags.targets)
    weights = {name: value.copy() for name, value in model.weights.items()}
    scaled_passages = model.scaled(bags.passages)
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, STEPS_PER_ROUND + 1):
        batch_indices = rng.choice(
            num_bags, min(num_bags, BAGS_PER_STEP), replace=False
        )
        bag_sizes = bags.offsets[batch_indices + 1] - bags.offsets[batch_indices]
        inputs = scaled_passages[concat_ranges(bags.offsets[batch_indices], bag_sizes)]
        lr = LEARNING_RATE * (
            1 - (round_number * STEPS_PER_ROUND + step) / (ROUNDS * STEPS_PER_ROUND + 1)
        )
        for name, gradient in compute_gradients(
            weights, inputs, lengths_to_offsets(bag_sizes), bags.targets[batch_indices]
        ).items():
            if not name.endswith("bias"):
                gradient = gradient + penalty * weights[name]
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                lr
                * first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
    return num_bags * np.concatenate([value.ravel() for value in weights.values()])


def init_weights(rng: np.random.Generator, num_features: int) -> Weights:
    """Return small random weights, with a zero-initialized output layer so that the initial score is 0.5."""
    return {
        "encoder": rng.normal(0, num_features**-0.5, (num_features, HIDDEN)),
        "encoder_bias": np.zeros(HIDDEN),
        "content": rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)),
        "gate": rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)),
        "attention": rng.normal(0, ATTENTION**-0.5, ATTENTION),
        "output": np.zeros(HIDDEN),
        "output_bias": np.zeros(1),
    }


def forward(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Run the forward pass and return all activations. Each bag must have at least one passage."""
    bag_starts = offsets[:-1]
    passage_to_bag = offsets_to_run_indices(offsets)
    hidden = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(hidden @ weights["content"])
    gate = _sigmoid(hidden @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(
        attention_logits
        - np.maximum.reduceat(attention_logits, bag_starts)[passage_to_bag]
    )
    attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[passage_to_bag]
    pooled = np.add.reduceat(attention[:, None] * hidden, bag_starts)
    probability = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return {
        "hidden": hidden,
        "content": content,
        "gate": gate,
        "attention": attention,
        "pooled": pooled,
        "probability": probability,
    }


def compute_gradients(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> Weights:
    """Return the gradient of the mean log loss with respect to each weight."""
    activations = forward(weights, inputs, offsets)
    passage_to_bag = offsets_to_run_indices(offsets)
    hidden = activations["hidden"]
    content = activations["content"]
    gate = activations["gate"]
    pooled = activations["pooled"]
    error = (activations["probability"] - targets) / len(targets)
    weighted_error = error[passage_to_bag] * activations["attention"]
    grad_attention_logits = weighted_error * (
        (hidden - pooled[passage_to_bag]) @ weights["output"]
    )
    grad_gated = np.outer(grad_attention_logits, weights["attention"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_hidden = (
        np.outer(weighted_error, weights["output"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_encoder = grad_hidden * (1 - hidden**2)
    return {
        "encoder": inputs.T @ grad_encoder,
        "encoder_bias": grad_encoder.sum(axis=0),
        "content": hidden.T @ grad_content,
        "gate": hidden.T @ grad_gate,
        "attention": (content * gate).T @ grad_attention_logits,
        "output": pooled.T @ error,
        "output_bias": error.sum(keepdims=True),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
