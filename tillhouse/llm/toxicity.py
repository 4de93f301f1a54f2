"""Toxicity scoring with a k-nearest neighbors (kNN) classifier over labelled examples.

With a full vocabulary, nearest neighbors match on topic rather than tone, because abusive words
are a small fraction of a text. The TF-IDF space therefore has one dimension per term that is
significantly more common in toxic examples, plus a catch-all term that counts all words to capture
toxic term density. A toxic example with no significant term adds its best term to the vocabulary;
otherwise it would be indistinguishable from an empty text. Document frequencies are computed over
the whole corpus, and the neighbor search is exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, lit, ln, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import broadcast_model, materialize_in_small_batches
from tillhouse.llm.block_max import BlockMaxIndex, SparseVector
from tillhouse.llm.documents import keyed_texts, exclude_documents
from tillhouse.llm.sampling import hash_sample
from tillhouse.operators.grouping import aggregate, first_per_group
from tillhouse.scratch import store

THRESHOLD = 0.7
# Word prefixes of this length are also terms, so rare inflections share their statistics.
STEM_LETTERS = 5

_WORD = re.compile(r"\w+")
_PREDICTION_SCHEMA = "struct<vote double, evidence array<struct<doc_id bigint, cosine double, toxic_share double>>>"


@dataclass(frozen=True)
class ToxicityConfig:
    """Settings for the toxicity model, which holds at most `max_examples` vectors.

    The vocabulary has up to `max_terms` significant terms, plus at most one per toxic example.
    """

    max_examples: int = 50_000
    max_terms: int = 2_000
    # A term's minimum log-likelihood ratio (about p < 0.0001) and lift over the clean rate.
    min_significance: float = 15.0
    min_lift: float = 5.0
    neighbors: int = 15
    evidence: int = 3


def _words(text: pa.BinaryScalar) -> list[str]:
    return _WORD.findall(text.as_py().decode(errors="replace").casefold())


def _stem(word: str) -> str:
    return f"{word[:STEM_LETTERS]}-"


def _labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Hash-sample up to `limit` labelled ids found in `docs`. Conflicting labels count as toxic."""
    valid_labels = aggregate(
        labels.where("int(toxic) IN (0, 1)"), ["doc_id"], toxic="max(int(toxic))"
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return store(hash_sample(matched_labels, limit, "doc_id"))


def _select_vocabulary(examples: DataFrame, settings: ToxicityConfig) -> list[str]:
    """Select the words and stems most indicative of toxicity, by Dunning's log-likelihood ratio.

    Near-duplicates usually share their minimum shingle hash and are deduplicated on it. Otherwise
    every word of a frequently copied insult would look toxic. Every toxic example that contains
    words is covered by at least one term.
    """

    @arrow_udf("struct<family bigint, terms array<string>>")
    def extract_features(texts: pa.Array) -> pa.Array:
        min_hashes, terms = [], []
        for words in map(_words, texts):
            shingles = (
                " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))
            )
            min_hashes.append(min(map(xxh64_intdigest, map(str.encode, shingles))) >> 1)
            unique_words = set(words)
            stems = {_stem(word) for word in unique_words if len(word) > STEM_LETTERS}
            terms.append(pa.array([[*unique_words, *stems]], pa.list_(pa.string())))
        columns = [pa.array(min_hashes, pa.int64()), pa.concat_arrays(terms)]
        return pa.StructArray.from_arrays(columns, ["family", "terms"])

    features = examples.select(
        "doc_key", "toxic", extract_features(_text_bytes()).alias("about")
    )
    features = materialize_in_small_batches(
        features.select("doc_key", "toxic", "about.*")
    )
    deduped = first_per_group(features, ["family", "toxic"], ["doc_key"])
    deduped = store(deduped.select("toxic", "terms"))
    num_toxic, num_clean = deduped.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    term_counts = aggregate(
        deduped.selectExpr("toxic", "explode(terms) AS term"),
        ["term"],
        in_toxic="count_if(toxic = 1)",
        in_clean="count_if(toxic = 0)",
    )

    def log_likelihood(hits: Column, total: int) -> Column:
        return sum(
            when(n > 0, n * ln(n / total)).otherwise(0) for n in (hits, total - hits)
        )

    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    per_class_ll = log_likelihood(in_toxic, num_toxic) + log_likelihood(
        in_clean, num_clean
    )
    llr = 2 * (
        per_class_ll - log_likelihood(in_toxic + in_clean, num_toxic + num_clean)
    )
    has_lift = in_toxic * num_clean > settings.min_lift * in_clean * num_toxic
    significant = term_counts.where(has_lift & (llr >= settings.min_significance))
    top_terms = [
        row.term
        for row in significant.orderBy(llr.desc(), "term").take(settings.max_terms)
    ]

    toxic_terms = features.where("toxic = 1").selectExpr(
        "doc_key", "explode(terms) AS term"
    )
    covered = (
        toxic_terms.where(col("term").isin(top_terms)).select("doc_key").distinct()
    )
    candidates = (
        toxic_terms.join(covered, "doc_key", "left_anti")
        .join(term_counts, "term", "left")
        .fillna(0)
    )
    # Sign the ratio, since it is equally high for terms that indicate clean examples.
    signed_llr = when(in_toxic * num_clean >= in_clean * num_toxic, llr).otherwise(-llr)
    sort_key = struct((~has_lift).alias("weak"), (-signed_llr).alias("doubt"), "term")
    fallback_terms = candidates.groupBy("doc_key").agg(
        F.min(sort_key)["term"].alias("term")
    )
    return top_terms + sorted(
        row.term for row in fallback_terms.select("term").distinct().collect()
    )


def _text_bytes() -> Column:
    return col("text").cast("binary")


def _count_terms(texts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return each text's term ids and counts. Id `len(vocabulary)` is the catch-all term."""
    term_ids = {term: i for i, term in enumerate(vocabulary)}
    stem_ids = {term[:-1]: i for term, i in term_ids.items() if term.endswith("-")}

    @arrow_udf("struct<terms array<int>, counts array<int>>")
    def vectorize(batch: pa.Array) -> pa.Array:
        terms, counts = [], []
        for words in map(_words, batch):
            stems = [word[:STEM_LETTERS] for word in words if len(word) > STEM_LETTERS]
            term_counts = Counter(
                term_ids[word] for word in filter(term_ids.__contains__, words)
            )
            term_counts.update(
                stem_ids[stem] for stem in filter(stem_ids.__contains__, stems)
            )
            term_counts[len(term_ids)] = len(words) + 1
            terms.append(sorted(term_counts))
            counts.append([term_counts[term] for term in terms[-1]])
        columns = [pa.array(values, pa.list_(pa.int32())) for values in (terms, counts)]
        return pa.StructArray.from_arrays(columns, ["terms", "counts"])

    return texts.select("doc_key", vectorize(_text_bytes()).alias("bag")).select(
        "doc_key", "bag.*"
    )


class KnnClassifier:
    """A kNN index of labelled examples. Identical vectors vote once, with their mean label."""

    def __init__(
        self, examples: Sequence[Row], idf: np.ndarray, settings: ToxicityConfig
    ) -> None:
        self._idf, self._settings = idf, settings
        examples_by_vector: dict[tuple, list[Row]] = {}
        for example in examples:
            terms, weights = self.vector(example.terms, example.counts)
            # Sorting by the highest-weighted terms puts similar vectors in the same block.
            order = np.argsort(-weights, kind="stable")
            key = tuple(terms[order].tolist()), tuple(weights[order].round(12).tolist())
            examples_by_vector.setdefault(key, []).append(example)
        groups = [examples_by_vector[key] for key in sorted(examples_by_vector)]
        vectors = [self.vector(group[0].terms, group[0].counts) for group in groups]
        self._index = BlockMaxIndex(vectors, len(idf))
        self._ids = [min(example.doc_id for example in group) for group in groups]
        self._sizes = np.array(
            [sum(example.rows for example in group) for group in groups], int
        )
        self._toxic = np.array(
            [sum(example.toxic for example in group) for group in groups], int
        )

    def vector(self, terms: Sequence[int], counts: Sequence[int]) -> SparseVector:
        """Return the L2-normalized TF-IDF vector, using log-scaled term frequencies."""
        term_ids = np.array(terms, int)
        weights = (1 + np.log(counts)) * self._idf[term_ids]
        return term_ids, weights / np.sqrt(weights @ weights)

    def verdict(
        self, terms: Sequence[int], counts: Sequence[int], held_out_label: int | None
    ) -> dict:
        """Return the neighbors' weighted toxic share, with the nearest neighbors as evidence.

        Votes are weighted by inverse squared distance. Pass a training example's label as
        `held_out_label` to exclude its own vote (leave-one-out).
        """
        k = self._settings.neighbors
        indices, cosines = self._index.nearest(self.vector(terms, counts), k + 1)
        sizes = self._sizes[indices]
        toxic_counts = self._toxic[indices]
        if held_out_label is not None:
            sizes[:1] -= 1
            toxic_counts[:1] -= held_out_label
        top_k = np.flatnonzero(sizes)[:k]
        indices, cosines, shares = (
            indices[top_k],
            cosines[top_k],
            toxic_counts[top_k] / sizes[top_k],
        )
        weights = (1.01 - cosines) ** -2
        return {
            "vote": weights @ shares / weights.sum() if len(indices) else 0.0,
            "evidence": [
                (self._ids[index], cosine, share)
                for index, cosine, share in zip(
                    indices[: self._settings.evidence], cosines, shares
                )
            ],
        }


def _calibrate(votes: DataFrame) -> Column:
    """Fit a logistic curve from `vote` to `toxic` on a histogram of votes (Platt scaling)."""
    bins = aggregate(
        votes, ["round(vote, 3) AS vote"], toxic="sum(toxic)", rows="count(*)"
    )
    vote, num_toxic, totals = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    num_clean = totals - num_toxic
    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    target = num_toxic * (num_toxic.sum() + 1) / (num_toxic.sum() + 2) + num_clean / (
        num_clean.sum() + 2
    )
    inputs = np.column_stack([vote, np.ones_like(vote)])
    coefs = np.zeros(2)
    ridge = 0.01
    for _ in range(50):
        probs = 1 / (1 + np.exp(-inputs @ coefs))
        hessian = inputs.T * (totals * probs * (1 - probs)) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (target - totals * probs) - ridge * coefs
        )
        coefs += step / max(1, np.abs(step).max() / 4)
    slope, intercept = coefs.tolist()
    if slope <= 0:
        return lit(float((num_toxic.sum() + 1) / (totals.sum() + 2)))
    return 1 / (1 + exp(-(slope * col("vote") + intercept)))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicityConfig = ToxicityConfig()
) -> DataFrame:
    """Return each row's `doc_key`, calibrated `score` from 0 to 1, and supporting `evidence`.

    `labels` (doc_id, toxic) identifies the training examples in `docs` by integer id. The evidence
    lists the nearest examples with their cosine similarity and label. A row is scored on its full
    text alone, and texts outside the sample are never shuffled.

    Null and empty texts score like any text with no vocabulary term. Labels that are null, not 0 or
    1, or have no matching document are ignored; if none remain, every score is 0.5. Duplicate rows
    are each scored, neighbor ties are broken deterministically, other columns are ignored, and
    empty input returns an empty result.
    """
    texts = keyed_texts(docs)
    sample = broadcast(_labelled_sample(docs, labels, settings.max_examples))
    join_condition = col("doc_key.doc_id") == col("doc_id")
    vocabulary = _select_vocabulary(texts.join(sample, join_condition), settings)

    term_counts = materialize_in_small_batches(_count_terms(texts, vocabulary))
    doc_freq = np.zeros(len(vocabulary) + 1)
    for term, num_docs in (
        term_counts.selectExpr("explode(terms)").groupBy("col").count().collect()
    ):
        doc_freq[term] = num_docs
    # Every document has the catch-all term, so its document frequency is the corpus size.
    idf = 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq))

    # Document ids may not be unique, so reapply the sample limit after the join.
    examples = term_counts.join(sample, join_condition).distinct()
    examples = store(
        hash_sample(examples, settings.max_examples, "doc_key").drop("doc_key")
    )
    deduped = aggregate(
        examples,
        ["terms", "counts"],
        doc_id="min(doc_id)",
        rows="count(*)",
        toxic="sum(toxic)",
    )
    model = broadcast_model(
        docs.sparkSession, KnnClassifier(sorted(deduped.collect()), idf, settings)
    )
    prediction_type = to_arrow_type(DataType.fromDDL(_PREDICTION_SCHEMA))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(
        terms: pa.Array, counts: pa.Array, held_out_labels: pa.Array
    ) -> pa.Array:
        # With only the catch-all term, the normalized vector is the same for any count.
        queries = [
            (tuple(t), tuple(c) if len(c) > 1 else (1,), label)
            for t, c, label in zip(
                terms.to_pylist(), counts.to_pylist(), held_out_labels.to_pylist()
            )
        ]
        predictions = {query: model.value.verdict(*query) for query in set(queries)}
        return pa.array([predictions[query] for query in queries], prediction_type)

    score = _calibrate(
        examples.withColumn("vote", predict("terms", "counts", "toxic")["vote"])
    )
    scored = term_counts.select(
        "doc_key", predict("terms", "counts", lit(None).cast("int")).alias("by")
    )
    return scored.select("doc_key", "by.*").select(
        "doc_key", score.alias("score"), "evidence"
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, labels).where(col("score") >= threshold)
    )
