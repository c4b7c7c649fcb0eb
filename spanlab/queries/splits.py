"""Queries for fold assignment, splitting, sharding and shuffling of the labelled spans."""

from pyspark.sql import DataFrame, SparkSession

from spanlab import defaults
from spanlab.operators import duplicates, folds, ordering, stratified_folds
from spanlab.sources.tables import read_table


def group_kfold(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each essay to a single fold, balancing row counts across folds."""
    return folds.group_kfold(read_table(spark, tables, "train_spans"))


GROUP_KFOLD_SQL = """
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT essay_id, count(*) AS n_rows,
           row_number() OVER (ORDER BY count(*) DESC, essay_id DESC) AS turn
    FROM train_spans WHERE essay_id != '' GROUP BY essay_id),
dealt AS (
    SELECT 1::BIGINT AS turn, [0, 0, 0, 0, 0]::BIGINT[] AS loads
    UNION ALL
    SELECT turn + 1, list_transform(loads, lambda load, place:
                         load + if(place = list_position(loads, list_min(loads)), n_rows, 0))
    FROM dealt JOIN queue USING (turn))
SELECT essay_id, n_rows, list_position(loads, list_min(loads)) - 1 AS kfold
FROM queue JOIN dealt USING (turn)
"""


def stratified_group_kfold(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each essay to a single fold, stratifying by span type and label."""
    return stratified_folds.stratified_group_kfold(
        read_table(spark, tables, "train_spans")
    )


def attach_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Join each span to its essay's fold, using -1 if the essay id is missing."""
    spans = read_table(spark, tables, "train_spans")
    return folds.attach_folds(spans, folds.group_kfold(spans))


ATTACH_FOLDS_SQL = f"""
SELECT train_spans.*, coalesce(kfold, -1) AS kfold
FROM train_spans LEFT JOIN ({GROUP_KFOLD_SQL}) USING (essay_id)
"""


def train_valid_split(spark: SparkSession, tables: str, held_out: int = 0) -> DataFrame:
    """Split spans on the held-out fold into separately indexed training and validation sets."""
    span_folds = attach_folds(spark, tables).select("discourse_id", "essay_id", "kfold")
    return folds.train_valid_split(span_folds, held_out).select(
        "side", "row_index", *span_folds.columns
    )


TRAIN_VALID_SPLIT_SQL = f"""
SELECT if(kfold = 0, 'valid', 'train') AS side,
       row_number() OVER (PARTITION BY kfold = 0 ORDER BY discourse_id) - 1 AS row_index,
       discourse_id, essay_id, kfold
FROM ({ATTACH_FOLDS_SQL})
"""


def fold_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count spans by fold and label."""
    spans = read_table(spark, tables, "train_spans")
    return folds.count_labels_by_fold(spans, folds.group_kfold(spans))


FOLD_LABEL_COUNTS_SQL = f"""
SELECT kfold, discourse_effectiveness, count(*) AS n FROM ({ATTACH_FOLDS_SQL})
WHERE kfold >= 0 AND discourse_effectiveness IS NOT NULL GROUP BY ALL
"""


def fold_stratum_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the distribution of each (span type, label) stratum across size-balanced folds."""
    spans = read_table(spark, tables, "train_spans")
    return folds.compute_fold_stratum_shares(spans, folds.group_kfold(spans))


FOLD_STRATUM_SHARES_SQL = f"""
SELECT stratum, fold::INT AS kfold, count(*) FILTER (own_fold = fold) AS n, n / count(*) AS share
FROM (SELECT discourse_type || '_' || discourse_effectiveness AS stratum, kfold AS own_fold,
             unnest(range(5)) AS fold
      FROM ({ATTACH_FOLDS_SQL}))
WHERE own_fold >= 0 AND stratum IS NOT NULL GROUP BY stratum, fold
"""


def cross_fold_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate texts that leak across folds despite grouping by essay."""
    spans = read_table(spark, tables, "train_spans")
    return duplicates.find_cross_fold_duplicates(spans, folds.group_kfold(spans))


CROSS_FOLD_DUPLICATES_SQL = f"""
SELECT discourse_text, count(*) AS n_rows, count(DISTINCT essay_id) AS n_essays,
       list_sort(list(DISTINCT kfold)) AS folds, count(DISTINCT discourse_effectiveness) AS n_labels
FROM ({ATTACH_FOLDS_SQL}) WHERE kfold >= 0 AND discourse_text IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT kfold) > 1
"""


def step_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the number of training steps for each fold."""
    spans = read_table(spark, tables, "train_spans")
    return folds.compute_training_steps(spans, folds.group_kfold(spans))


STEP_BUDGET_SQL = f"""
SELECT kfold, total - n_valid AS n_train, n_valid,
       n_train * 5 // 8 AS total_steps, n_train / 8 AS steps_per_epoch
FROM (SELECT kfold, sum(n_rows)::BIGINT AS n_valid, (SELECT count(*) FROM train_spans) AS total
      FROM ({GROUP_KFOLD_SQL}) GROUP BY kfold)
"""


def equal_shards(spark: SparkSession, tables: str, n_shards: int = 12) -> DataFrame:
    """Index spans in id order and split them into contiguous shards of nearly equal size."""
    ids = read_table(spark, tables, "train_spans").select("discourse_id")
    sharded = ordering.assign_equal_shards(ids, ["discourse_id"], n_shards)
    return sharded.select("row_index", "discourse_id", "shard")


EQUAL_SHARDS_SQL = """
SELECT *, (ntile(12) OVER (ORDER BY row_index) - 1)::INT AS shard
FROM (SELECT row_number() OVER (ORDER BY discourse_id) - 1 AS row_index, discourse_id
      FROM train_spans)
"""


def shuffle_rows(
    spark: SparkSession, tables: str, seed: int = defaults.SEED
) -> DataFrame:
    """Shuffle spans into a reproducible random order."""
    ids = read_table(spark, tables, "train_spans").select("discourse_id", "essay_id")
    return ordering.shuffle_rows(ids, seed).select("position", *ids.columns)


def number_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Index spans in id order within each essay. Scales to any number of essays."""
    spans = read_table(spark, tables, "train_spans").filter("essay_id != ''")
    ids = spans.select("essay_id", "discourse_id")
    return ordering.index_within_groups(ids, ["essay_id"], ["discourse_id"], "span_no")


NUMBER_SPANS_SQL = """
SELECT essay_id, discourse_id,
       row_number() OVER (PARTITION BY essay_id ORDER BY discourse_id) - 1 AS span_no
FROM train_spans WHERE essay_id != ''
"""
