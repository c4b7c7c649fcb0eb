"""Queries for feature vectors, pooled encoder outputs, logits and probabilities."""

from pyspark.sql import DataFrame, SparkSession

from spanlab.functions.tokens import PIECE_BPE
from spanlab.operators import features, heads, pooling
from spanlab.plans.inputs import Corpus
from spanlab.sources.tables import read_corpus, read_table
from spanlab.sources.weights import load_embeddings, load_heads

# Dimension of each hidden state vector in the ``token_states`` table.
HIDDEN_SIZE = 16


def encode_features(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each labelled span and its essay as one vector using the frozen token embeddings."""
    embeddings = load_embeddings(
        read_table(spark, tables, "token_embeddings"), PIECE_BPE
    )
    encoded = features.encode_features(
        *_read_deduplicated_corpus(spark, tables), embeddings
    )
    return encoded.select("discourse_id", "features", "n_ids", "label")


def token_count_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build sparse token counts per labelled span, counting span and essay tokens separately."""
    token_counts = features.token_count_features(
        *_read_deduplicated_corpus(spark, tables)
    )
    return token_counts.select("discourse_id", "indices", "counts", "label")


def mean_pool(spark: SparkSession, tables: str) -> DataFrame:
    """Average each span's token vectors over its unmasked positions."""
    return pooling.mean_pool(read_table(spark, tables, "token_states"), HIDDEN_SIZE)


VALID_TOKEN_STATES_SQL = """
SELECT DISTINCT discourse_id, hidden_state::DOUBLE[][] AS states, attention_mask AS mask
FROM token_states
WHERE len(hidden_state) = len(attention_mask)
  AND len([x FOR x IN flatten(hidden_state) IF NOT isfinite(x)]) = 0
"""

MEAN_POOL_SQL = f"""
SELECT discourse_id,
       [coalesce(list_avg([h[d] FOR h IN kept]), 0) FOR d IN range(1, 17)] AS pooled,
       len(kept)::INT AS n_tokens
FROM (SELECT discourse_id, list_where(states, mask::BOOLEAN[]) AS kept FROM ({VALID_TOKEN_STATES_SQL}))
"""


def attention_pool(spark: SparkSession, tables: str) -> DataFrame:
    """Pool each span's token vectors using each fold's stored attention weights."""
    head_weights = load_heads(read_table(spark, tables, "head_weights"))
    return pooling.attention_pool(
        read_table(spark, tables, "token_states"), head_weights
    )


def linear_logits(spark: SparkSession, tables: str) -> DataFrame:
    """Compute logits and class probabilities for mean-pooled spans with each fold's linear head."""
    head_weights = load_heads(read_table(spark, tables, "head_weights"))
    pooled = mean_pool(spark, tables).drop("n_tokens")
    return heads.with_probabilities(heads.linear_logits(pooled, "pooled", head_weights))


def average_logits(spark: SparkSession, tables: str) -> DataFrame:
    """Average each forward pass's logits across dropout heads and compute class probabilities."""
    valid_logits = heads.sound_head_logits(read_table(spark, tables, "head_logits"))
    averaged = heads.average_logits(valid_logits).drop("batch_id", "logits")
    return heads.with_probabilities(averaged, "mean_logits")


FORWARD_PASSES_SQL = """
SELECT *, [list_avg([head[c] FOR head IN heads]) FOR c IN [1, 2, 3]] AS mean_logits
FROM (SELECT DISTINCT discourse_id, fold, batch_id, logits::DOUBLE[][] AS heads FROM head_logits
      WHERE len(logits) > 0 AND len([x FOR x IN flatten(logits) IF NOT isfinite(x)]) = 0)
"""

AVERAGE_LOGITS_SQL = f"""
SELECT discourse_id, fold, len(heads)::INT AS n_heads, mean_logits,
       odds[1] / list_sum(odds) AS ineffective, odds[2] / list_sum(odds) AS adequate,
       odds[3] / list_sum(odds) AS effective
FROM (SELECT *, [exp(x - list_max(mean_logits)) FOR x IN mean_logits] AS odds
      FROM ({FORWARD_PASSES_SQL}))
"""


def _read_deduplicated_corpus(spark: SparkSession, tables: str) -> Corpus:
    return Corpus(*read_corpus(spark, tables, "train")).without_copies()
