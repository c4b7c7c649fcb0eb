"""Operators that union and reconcile multiple span tables and essay folders."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct


def union_with_source(
    dfs_by_source: Mapping[str | int, DataFrame], source_col: str = "source"
) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and storing each row's source in ``source_col``."""
    tagged_dfs = (
        df.select(lit(source).alias(source_col), "*")
        for source, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def compute_essay_coverage(
    span_dfs: Mapping[str, DataFrame], essay_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile span tables with essay tables, both keyed by folder name.

    Returns one row per folder and essay ID present on either side, with ``n_spans``, ``has_file``
    and ``in_other_folder``. Uses a single aggregation over the ID columns instead of three joins.
    """
    folders = sorted({*span_dfs, *essay_dfs})
    span_ids_df = union_with_source(
        {folder: df.select("essay_id") for folder, df in span_dfs.items()}
    )
    file_ids_df = union_with_source(
        {folder: df.select("essay_id") for folder, df in essay_dfs.items()}
    )
    all_ids_df = union_with_source({"span": span_ids_df, "file": file_ids_df}, "kind")
    is_file = col("kind") == "file"
    folder_counts = [
        struct(
            lit(folder).alias("folder"),
            count_if(~is_file & (col("source") == folder)).alias("n_spans"),
            count_if(is_file & (col("source") == folder)).alias("n_own_files"),
        )
        for folder in folders
    ]
    return (
        all_ids_df.filter("essay_id IS NOT NULL")
        .groupBy("essay_id")
        .agg(array(*folder_counts).alias("folders"), count_if(is_file).alias("n_files"))
        .select("essay_id", "n_files", inline("folders"))
        .filter("n_spans > 0 OR n_own_files > 0")
        .selectExpr(
            "folder",
            "essay_id",
            "n_spans",
            "n_own_files > 0 AS has_file",
            "n_files > n_own_files AS in_other_folder",
        )
    )
