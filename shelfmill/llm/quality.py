"""Text quality scoring using pooled word vectors and a small calibrated neural network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from shelfmill.llm.arrays import apply_in_chunks, to_binary_array, to_byte_view
from shelfmill.llm.network import TwoLayerNetwork
from shelfmill.llm.word_vectors import WordVectors


@dataclass(frozen=True)
class QualityClassifier:
    """A document quality classifier whose scores depend only on the text column."""

    vectors: WordVectors
    network: TwoLayerNetwork

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        most_examples: int = 20_000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "QualityClassifier":
        """Fit word vectors on all texts, then train the network on a labelled sample.

        Up to ``most_examples`` rows are sampled by a hash of the id; their vectors take about
        1 kB each. Labels other than 0 and 1, null ids and ids with no matching document are
        ignored. Identical examples are deduplicated; examples with conflicting labels are kept.
        """
        texts = documents.select(
            col(id_column).alias("id"), col(text_column).alias("text")
        )
        vectors = WordVectors.fit(texts, "text")

        def pool_to_bytes(chunk: pa.Array) -> pa.Array:
            pooled = vectors.pool(chunk)
            offsets = np.arange(len(chunk) + 1) * pooled.strides[0]
            return to_binary_array(pooled.ravel(), offsets).cast(pa.binary())

        sampled_labels = (
            labels.select(col(id_column).alias("id"), col(label_column).alias("label"))
            .filter("label IN (0, 1)")
            .join(texts, "id", "left_semi")
            .distinct()
            .orderBy(xxhash64("id"), "id", "label")
            .limit(most_examples)
        )
        examples = (
            texts.join(broadcast(sampled_labels), "id")
            .select(
                "id",
                "label",
                apply_in_chunks(pool_to_bytes, "text", "binary").alias("pooled"),
            )
            .distinct()
            .orderBy(xxhash64("pooled"), "label")
            .limit(most_examples)
            .toArrow()
        )
        pooled_bytes, _ = to_byte_view(examples["pooled"].combine_chunks())
        features = pooled_bytes.view(np.float32).reshape(-1, vectors.pooled_size)
        return cls(vectors, TwoLayerNetwork.fit(features, examples["label"].to_numpy()))

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Identical texts score the same.

        Null, empty and blank texts score 0. With no training examples, all other texts score 0.5.
        """

        def score_chunk(chunk: pa.Array) -> pa.Array:
            pooled = self.vectors.pool(chunk)
            return pa.array(
                self.network.probabilities(pooled).round(9) * pooled.any(axis=1)
            )

        return apply_in_chunks(score_chunk, text, "double")
