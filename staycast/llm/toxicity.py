"""Document toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights. It can therefore learn that a harsh word is
toxic alongside the mention of a group even though each is harmless alone, which a linear model cannot express.

Each document is represented as a set of terms: its words plus their stems, which generalize to inflections not
seen in training. Features are not length-normalized, since one insult makes a long text as toxic as a short one.
Frequently repeated terms get an extra feature, which separates a tirade from a harmless word with an insult's stem.

All terms are used in training. Those with the strongest univariate association with the label get dedicated
features, and the rest are hashed into buckets, each with its own weight and factors. Training examples stay on
the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    size,
    when,
    xxhash64,
)

from staycast.llm.arrays import RaggedArray, unique_counts
from staycast.llm.averaging import fit_on_shards
from staycast.llm.batches import Columns, map_batches, map_texts, apply_text_udf
from staycast.llm.corpus import bounded_sample, select_keyed_text, null_to_empty
from staycast.llm.factorization import MiniBatchTrainer, FactorizationMachine, FitConfig
from staycast.llm.words import TokenizedTexts
from staycast.sources import files
from staycast.sources.outputs import materialize

STEM_LENGTHS = range(4, 9)
# A term counts as repeated if it occurs more than once and averages at least one occurrence per this many words.
REPEAT_WINDOW_WORDS = 256
# A term's regularization scales with the inverse square of its evidence, and has a multiplier of 1 at this value.
REFERENCE_EVIDENCE = 35.0
_REPEATED_TERM_FLAG = 1 << 30
_HASH_MASK = _REPEATED_TERM_FLAG - 1
_PREFILTER_MASK = (1 << 20) - 1
# Bucket ids start above the range of term hashes.
_FIRST_BUCKET = 1 << 31
_BUCKET_MASK = (1 << 15) - 1


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization ``machine`` and its features, stored in ``terms`` as sorted term hashes and bucket ids."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: RaggedArray) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic."""
        hashes = np.arange(_BUCKET_MASK + 1)
        has_bucket = np.isin(_hash_buckets(hashes), self.terms) | np.isin(
            _hash_buckets(hashes | _REPEATED_TERM_FLAG), self.terms
        )
        prefilter = np.resize(has_bucket, _PREFILTER_MASK + 1)
        prefilter[self.terms & _PREFILTER_MASK] = True
        return self.machine.probabilities(
            _to_feature_indices(_extract_term_sets(texts, prefilter), self.terms)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        params = {"terms": self.terms, **vars(self.machine)}
        files.write_json(
            spark, path, {name: values.tolist() for name, values in params.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model."""
        params = {
            name: np.array(values)
            for name, values in files.read_json(spark, path).items()
        }
        factors = params["factors"] if len(params["terms"]) else np.zeros((0, 0))
        return cls(
            params["terms"].astype(np.int64),
            FactorizationMachine(params["bias"], params["weights"], factors),
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_terms: int = 1_024,
    min_evidence: float = 10.8,
    fitting: FitConfig = FitConfig(),
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    At most ``max_rows`` labelled documents are sampled by hash and deduplicated. Spark counts all their terms
    and selects the top ``max_terms`` whose likelihood-ratio statistic (evidence) is at least ``min_evidence``
    (by default, p < 0.001). All other terms are hashed into a fixed number of buckets. With so many candidates,
    some terms pass by chance, so those with less evidence are regularized more strongly.

    Labels with a null id or value are skipped, and a document with multiple labels is toxic if any is positive.
    Unless both classes are present, every text gets the same score.
    """
    examples = _sample_training_examples(docs, labels, max_rows, fitting.seed)
    n_rows, n_toxic, n_terms = examples.agg(
        count("*"), count_if("toxic"), F.sum("n_terms")
    ).first()
    terms, evidence = _select_features(
        examples, n_rows, n_toxic, max_terms, min_evidence
    )
    penalty_scales = (REFERENCE_EVIDENCE / np.maximum(evidence, 1)) ** 2
    is_bucket = terms >= _FIRST_BUCKET
    trainer = MiniBatchTrainer(
        n_rows, n_toxic, penalty_scales, int(is_bucket.sum()), fitting
    )
    fm = fit_on_shards(
        _encode_examples(examples, terms, trainer.number_type), n_terms or 0, trainer
    )
    # Prune buckets whose weight and factors are all zero, since they cannot affect any score.
    keep_mask = ~is_bucket | (fm.weights != 0) | fm.factors.any(axis=1)
    return ToxicityModel(
        terms[keep_mask],
        FactorizationMachine(fm.bias, fm.weights[keep_mask], fm.factors[keep_mask]),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, based only on that row's full text.

    Null and empty texts score the same as a text with no known features. Duplicate rows and null ids are scored
    normally, long texts are not truncated, extra columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _score_column(docs, model).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Filter ``docs`` to the rows scoring below ``threshold``, keeping all columns. Requires no shuffle."""
    return docs.where(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(
        docs.sparkSession, null_to_empty("text"), model.scores, "double"
    )


def _extract_term_sets(
    texts: RaggedArray, prefilter: np.ndarray | None = None
) -> RaggedArray:
    """Return each text's distinct term hashes, optionally limited by a ``prefilter`` mask indexed by their low bits."""
    words, pair_chunks = TokenizedTexts(texts), []
    for hashes in (words.hashes(), *map(words.stem_hashes, STEM_LENGTHS)):
        hashes = (
            hashes
            if prefilter is None
            else hashes.where(prefilter[hashes.values & _PREFILTER_MASK])
        )
        pair_chunks.append(hashes.owners << 32 | hashes.values & _HASH_MASK)
    pairs, counts = unique_counts(np.concatenate(pair_chunks))
    is_repeated = (counts > 1) & (
        counts * REPEAT_WINDOW_WORDS >= np.diff(words.offsets)[pairs >> 32]
    )
    pairs = np.sort(np.concatenate([pairs, pairs[is_repeated] | _REPEATED_TERM_FLAG]))
    return RaggedArray.of_owners(pairs & 0xFFFFFFFF, pairs >> 32, len(texts))


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map term hashes to bucket ids. A repeated term maps to the bucket after that of its base term."""
    return _FIRST_BUCKET + ((hashes + (hashes >= _REPEATED_TERM_FLAG)) & _BUCKET_MASK)


def _to_feature_indices(hashes: RaggedArray, terms: np.ndarray) -> RaggedArray:
    """Map each row's hashes to distinct indices into ``terms``, falling back to their hash buckets."""
    values = hashes.values.astype(np.int64)
    vocabulary = pa.array(terms)
    term_indices, bucket_indices = (
        pc.index_in(pa.array(keys), vocabulary)
        for keys in (values, _hash_buckets(values))
    )
    indices = pc.coalesce(term_indices, bucket_indices).fill_null(-1).to_numpy()
    return RaggedArray(indices, hashes.offsets).where(indices >= 0).frequencies()[0]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample and deduplicate labelled texts, returning ``text_hash``, ``toxic``, ``terms`` and ``n_terms``."""
    doc_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = bounded_sample(
        doc_labels, max_rows, xxhash64(lit(seed), "doc_id"), doc_labels.count()
    )
    labelled = (
        select_keyed_text(docs).join(broadcast(sampled_labels), "doc_id").drop("doc_id")
    )
    examples = map_texts(
        labelled,
        lambda texts: {"terms": _extract_term_sets(texts).to_lists()},
        "terms array<int>",
    )
    examples = materialize(examples.distinct().withColumn("n_terms", size("terms")))
    key_cols = ["text_hash", "toxic"]
    # Examples can only outnumber the sampled labels when multiple texts share a doc_id.
    if (n_rows := examples.count()) > max_rows:
        sampled_keys = bounded_sample(
            examples.select(key_cols), max_rows, xxhash64(*key_cols), n_rows
        )
        return examples.join(broadcast(sampled_keys), key_cols, "left_semi")
    return examples


def _encode_examples(
    examples: DataFrame, terms: np.ndarray, index_dtype: np.dtype
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            indices = _to_feature_indices(RaggedArray.of_arrow(batch["terms"]), terms)
            features = RaggedArray(
                indices.values.astype(index_dtype), indices.offsets
            ).to_binary()
            yield {
                "key": batch["text_hash"],
                "label": batch["toxic"],
                "features": features,
            }

    return map_batches(
        examples, encode_batches, "key bigint, label boolean, features binary"
    )


def _select_features(
    examples: DataFrame, n_rows: int, n_toxic: int, max_terms: int, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted feature ids (selected terms plus buckets for the rest) and each one's maximum term evidence."""
    if not 0 < n_toxic < n_rows:
        return np.zeros(0, np.int64), np.zeros(0)

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / total)).otherwise(0.0)
            for n in (positives, total - positives)
        )

    toxic_count = count_if("toxic")
    doc_count = count("*")
    alt_loglik = log_likelihood(toxic_count, doc_count) + log_likelihood(
        n_toxic - toxic_count, n_rows - doc_count
    )
    evidence = 2 * (alt_loglik - log_likelihood(lit(n_toxic), lit(n_rows)))
    stats = (
        examples.select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(evidence.alias("evidence"))
    )
    stats = materialize(stats)
    top_terms = (
        stats.where(col("evidence") >= min_evidence)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    term = col("term").cast("bigint")
    bucket = _FIRST_BUCKET + (
        term + (term >= _REPEATED_TERM_FLAG).cast("int")
    ).bitwiseAND(_BUCKET_MASK)
    remaining_terms = stats.join(broadcast(top_terms), "term", "left_anti")
    buckets = remaining_terms.groupBy(bucket.alias("term")).agg(
        F.max("evidence").alias("evidence")
    )
    features = top_terms.unionByName(buckets).toArrow().sort_by("term")
    return features["term"].to_numpy(), features["evidence"].to_numpy()
