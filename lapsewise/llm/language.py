"""Language identification with a string kernel and kernel ridge regression (Ionescu, Popescu and Cahill, 2016).

The kernel of two texts is the number of distinct character n-grams of length 1 to 4 that they share, normalized by
the geometric mean of their distinct n-gram counts. The Nystroem approximation represents a text by its kernel values
against a few landmark texts, and a one-vs-rest ridge regression per language is fitted on those features.

Texts are lowercased and never truncated, and n-grams are hashed to 18 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_fraction
from lapsewise.llm.shipping import broadcast_with_code
from lapsewise.llm.tokens import iter_strings
from lapsewise.sources.scratch import materialize

UNDETERMINED = "und"
MAX_FIT_ROWS = 20_000
LANDMARKS = 256
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATRIX_CELLS = 2**22
_COLUMNS_PER_BLOCK = 2**10


def ngram_presence(text: str) -> np.ndarray:
    """Return a boolean vector, indexed by hash value, that marks the n-grams present in the text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    presence = np.zeros(2**_HASH_BITS, bool)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        presence[(hashes >> (32 - _HASH_BITS)).astype(np.intp)] = True
    return presence


def _presence_blocks(texts: pa.Array, ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the texts' L2-normalized presence vectors, restricted to ``ngrams``, in bounded-size row blocks."""
    for block in batched(iter_strings(texts), _MATRIX_CELLS // max(len(ngrams), 1) + 1):
        features = np.zeros((len(block), len(ngrams)), np.float32)
        for row, text in zip(features, block, strict=True):
            if text:
                presence = ngram_presence(text)
                np.multiply(
                    presence.take(ngrams),
                    np.float32(np.count_nonzero(presence) ** -0.5),
                    out=row,
                )
        yield features


@dataclass(frozen=True)
class Landmarks:
    """Landmark presence vectors, stored as rows of packed ``bits``. Only their ``grams`` contribute to the kernel."""

    bits: np.ndarray

    @cached_property
    def grams(self) -> np.ndarray:
        """The hashed n-grams present in at least one landmark."""
        return np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(self.bits)))

    def columns(self) -> Iterator[np.ndarray]:
        """Yield the landmarks' L2-normalized presence vectors, restricted to ``grams``, in column blocks."""
        scales = (
            np.array(
                [np.count_nonzero(np.unpackbits(row)) for row in self.bits], np.float32
            )[:, None]
            ** -0.5
        )
        for start in range(0, len(self.grams), _COLUMNS_PER_BLOCK):
            ngrams = self.grams[start : start + _COLUMNS_PER_BLOCK]
            yield (
                self.bits[:, ngrams >> 3] >> (7 - (ngrams & 7)).astype(np.uint8) & 1
            ) * scales


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the landmark vectors times their ridge coefficients, so one matrix product scores a batch.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_fit_rows: int = MAX_FIT_ROWS,
    landmarks: int = LANDMARKS,
    ridge: float = 1e-2,
    seed: int = 0,
) -> LanguageModel:
    """Fit on at most about ``max_fit_rows`` distinct texts, sampled by hash with an equal quota per language.

    Rows with a null label or no letters are skipped. If no rows remain, an empty model is returned.
    """
    rows = labelled.select(
        F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")
    )
    rows = rows.where(F.col("label").isNotNull() & _has_letter(F.col("text")))
    label_counts = dict(
        rows.groupBy("label")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
    if not label_counts:
        return LanguageModel(
            (UNDETERMINED,), np.zeros(0, np.intp), np.zeros((0, 1), np.float32)
        )

    languages = tuple(sorted(label_counts))
    fractions = [
        max_fit_rows / len(languages) / max(label_counts[language], 1)
        for language in languages
    ]
    label_index = (F.array_position(F.lit(list(languages)), F.col("label")) - 1).cast(
        "int"
    )
    encoded = rows.select(
        "text",
        label_index.alias("label"),
        random_fraction("text", seed, "language").alias("draw"),
    )
    sample = materialize(
        encoded.where(
            F.col("draw") < F.get(F.lit(fractions), F.col("label"))
        ).distinct()
    )

    landmark_set = _choose_landmarks(sample, math.ceil(landmarks / len(languages)))
    gram_matrix, moments = _normal_equations(sample, landmark_set, len(languages))
    penalty = sum(
        block.astype(np.float64) @ block.T for block in landmark_set.columns()
    )
    coefficients = np.linalg.lstsq(gram_matrix + ridge * penalty, moments, rcond=None)[
        0
    ]
    weights = np.concatenate(
        [block.T @ coefficients for block in landmark_set.columns()]
    )
    return LanguageModel(languages, landmark_set.grams, weights.astype(np.float32))


def predict_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``, the winning regression's output held between 0 and 1.

    A null text, or one without a letter, is ``und`` with score 0. Ties go to the language that sorts first. A text
    unlike all languages, or a mixture of several, scores low.
    """
    broadcast_model = broadcast_with_code(spark, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        fitted = broadcast_model.value
        outputs = np.concatenate(
            [
                features @ fitted.weights
                for features in _presence_blocks(texts, fitted.grams)
            ]
        )
        labels = np.where(
            texts.is_valid(),
            np.array(fitted.languages, object)[outputs.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = outputs.max(axis=1).clip(0, 1).astype(np.float64).round(4)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    return predict(F.when(_has_letter(text), text))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``lang_pred`` and ``score`` of every row, including duplicates. Other columns are ignored."""
    prediction = predict_language(docs.sparkSession, F.col(text_col), model)
    return docs.select(id_col, prediction.alias("prediction")).select(
        id_col, "prediction.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Keep the rows, with all their columns, that score at least ``min_score`` for one of the model's languages.

    An empty model has no basis for rejecting a text, so it keeps every text that contains a letter.
    """
    if not len(model.grams):
        return docs.where(_has_letter(F.col(text_col)))
    prediction = predict_language(docs.sparkSession, F.col(text_col), model)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _choose_landmarks(sample: DataFrame, per_language: int) -> Landmarks:
    """Select the texts with the lowest ``draw`` in each language as landmarks.

    Only the bounded sample's labels and draws, and the landmark vectors, are collected to the driver.
    """

    @F.arrow_udf("binary")
    def pack_presence(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(ngram_presence(text)).tobytes()
                for text in iter_strings(texts)
            ],
            pa.binary(),
        )

    draw_table = sample.select("label", "draw").toArrow()
    labels = draw_table["label"].to_numpy()
    draws = draw_table["draw"].to_numpy()
    lowest_draws = np.concatenate(
        [np.sort(draws[labels == label])[:per_language] for label in np.unique(labels)]
    )
    selected = sample.where(F.col("draw").isin(lowest_draws.tolist())).select(
        "label", "draw", pack_presence("text")
    )
    return Landmarks(
        np.stack(
            [np.frombuffer(bits, np.uint8) for _, _, bits in sorted(selected.collect())]
        )
    )


def _normal_equations(
    sample: DataFrame, landmarks: Landmarks, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``K'K`` and ``K'Y`` across partitions for the sample's kernel matrix ``K`` and one-hot targets ``Y``."""
    broadcast_landmarks = broadcast_with_code(sample.sparkSession, landmarks)
    n_landmarks = len(landmarks.bits)

    def compute_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmark_blocks = list(broadcast_landmarks.value.columns())
        ngrams = broadcast_landmarks.value.grams

        def compute_kernel(features: np.ndarray) -> np.ndarray:
            feature_blocks = np.split(
                features,
                range(_COLUMNS_PER_BLOCK, len(ngrams), _COLUMNS_PER_BLOCK),
                axis=1,
            )
            return sum(
                (x @ y.T).astype(np.float64)
                for x, y in zip(feature_blocks, landmark_blocks, strict=True)
            )

        for batch in batches:
            kernel = np.concatenate(
                list(map(compute_kernel, _presence_blocks(batch["text"], ngrams)))
            )
            products = kernel.T @ np.hstack(
                [kernel, np.eye(n_languages)[batch["label"].to_numpy()]]
            )
            yield pa.record_batch(
                {"landmark": np.arange(n_landmarks), "products": list(products)}
            )

    def sum_products(partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "landmark": partials["landmark"][:1],
                "products": [partials["products"].to_numpy().sum()],
            }
        )

    schema = "landmark long, products array<double>"
    sums = (
        sample.mapInArrow(compute_products, schema)
        .groupBy("landmark")
        .applyInArrow(sum_products, schema)
    )
    products = np.array([row.products for row in sorted(sums.collect())])
    return products[:, :n_landmarks], products[:, n_landmarks:]
