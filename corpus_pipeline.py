"""Pipeline that turns raw documents into balanced shards of a cleaned training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the input
columns, including extra ones. Texts are never truncated, and every stage accepts empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spanlab.execution import materialize, temporary_tables
from spanlab.llm.decontamination import drop_contaminated, split_items
from spanlab.llm.jaccard_join import drop_near_duplicates
from spanlab.llm.language_id import drop_unidentified, fit_language_identifier
from spanlab.llm.mixing import mix_sources
from spanlab.llm.quality import fit_quality_model, predict_quality
from spanlab.llm.queries import read
from spanlab.llm.sharding import assign_shards
from spanlab.session import session_builder
from spanlab.sources.tables import table_exists


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language.

    The identifier is trained on ``lang``; rows with a null ``lang`` are still classified. Texts
    tied between two languages are dropped, and duplicate rows all get the same result.
    """
    return drop_unidentified(docs, fit_language_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Identical rows are reduced to one. Rows with a null id or a null or blank text are not grouped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with an item in the ``benchmark`` table.

    Matching uses only each row's text; null texts and null items never match.
    """
    return drop_contaminated(docs, split_items(read(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, with source weights cycling through 5, 2 and 1.

    Higher-quality texts are more likely to be sampled. Quality is scored by a model trained on the
    ``labels`` table if it exists, and by a heuristic otherwise. A null source is its own group, a
    null text has zero words, and duplicate rows get the same sampling decision.
    """
    if not table_exists(spark, sf_dir, "labels"):
        return mix_sources(docs)
    model = fit_quality_model(docs, read(spark, sf_dir, "labels"))
    return mix_sources(docs, quality=predict_quality(model)["score"])


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, assigning all copies of a document to the same shard.

    Existing columns with these names are overwritten. Null text is treated as empty, and rows with
    a null id are also assigned a slot.
    """
    return assign_shards(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Results are written under ``spark.checkpoint.dir``, and only the final one is retained.
    """
    docs = read(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize_result:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the output partitioned by shard and sorted by slot."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "table_folder", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_folder", help="a new folder for shard=0 to shard=15")
    args = parser.parse_args(argv)
    spark = session_builder("corpus pipeline").getOrCreate()
    with temporary_tables(spark):
        shards_df = run(spark, args.table_folder).orderBy("shard", "slot")
        shards_df.write.partitionBy("shard").parquet(args.output_folder)


if __name__ == "__main__":
    main()
