"""Cluster near duplicates with an exact Jaccard self-join on word shingles, using PartEnum.

1. Deduplicate identical shingle sets, using the document with the smallest id as representative.
2. Generate candidates from representatives that share a signature. Similar sets share several
   signatures, so each document can skip its most frequent ones (boilerplate) without losing recall.
3. Group documents that share a signature into a *neighbourhood* keyed by their smallest id
   (``host``). Near duplicates share hundreds of signatures but only a few neighbourhoods, so each
   text is shuffled only a few times. Templated texts fall into dozens of overlapping
   neighbourhoods, which are merged into one.
4. Verify each neighbourhood against the texts, in size-bounded partitions called *cells*. Documents
   that are already connected are not compared again, so cost is linear in the size of a cluster.
5. A neighbourhood is *unresolved* if it spans several cells and still has several components.
   Outliers, which have too few common shingles to match on those alone, are compared only with
   documents that share their rare shingles.
6. Compare the remaining members across pairs of cells, with a fan-out that grows each round, so
   only documents that fail to match the largest component are compared with all of it. These
   comparisons use bit sketches; a text is shuffled to a cell only if its sketch allows a match.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from spanlab.execution import (
    collection_literal,
    materialize,
    get_default_task_count,
    temporary_tables,
)
from spanlab.llm.components import connected_components
from spanlab.llm.frames import (
    filter_by_ids,
    prepare_for_udf,
    apply_text_udf,
    select_id_and_text,
    with_struct_fields,
)
from spanlab.llm.partenum import BAND_MASK, PartEnum
from spanlab.llm.shared_keys import find_rare_keys, find_shared_keys
from spanlab.llm.shingles import Shingler
from spanlab.operators.joins import lookup_join

# Upper bounds on the expected number of shingles and documents per cell.
CELL_SHINGLES = 2**18
CELL_DOCUMENTS = 2**8
# A document in more neighbourhoods than this is treated as templated.
FEW_NEIGHBOURHOODS = 8
# A shingle is rare if it occurs in at most this many documents across unresolved neighbourhoods.
RARE_HOLDERS = 64
# Number of cells each cell is paired with in the first round, and the growth factor per round.
REACH = 4

_CELL_KEY = ("host", "cell")


class NearDuplicates(NamedTuple):
    """``members`` has one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    id in its connected component) and ``representative_id`` (smallest id with the same shingles).

    ``links`` has verified pairs of representatives: ``doc_id``, ``other_id`` and ``jaccard``. By
    default it has enough pairs to connect each component; with ``every_link`` it has all of them.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    every_link: bool = False,
) -> NearDuplicates:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text with fewer than ``shingle_words`` words is a single shingle. Null or blank texts
    have no shingles and are never linked. Rows with a null id are never linked either, and get a
    null component. Rows with the same id are all returned and share their links. Texts are never
    truncated. Empty input returns no rows, and other columns are ignored.

    ``every_link`` produces the same components, but makes the cost quadratic in the size of a
    near-duplicate cluster.
    """
    shingler = Shingler(PartEnum(threshold), shingle_words)
    docs = prepare_for_udf(select_id_and_text(docs))
    with temporary_tables(docs.sparkSession) as keep:
        digests = apply_text_udf(
            "text", shingler.digests, "n_shingles long, digest binary"
        )
        digest_expr = (
            "if(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL) AS digest"
        )
        doc_digests = materialize(
            with_struct_fields(docs, digests).selectExpr(
                "doc_id", "n_shingles", digest_expr
            )
        )
        classes = materialize(
            doc_digests.filter("digest IS NOT NULL")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_rows"))
        )
        duplicates = doc_digests.join(classes, "doc_id", "left_anti")
        representatives = filter_by_ids(
            docs.filter("doc_id IS NOT NULL"), duplicates, "left_anti"
        )
        neighbours = materialize(_neighbourhoods(representatives, classes, shingler))
        links, components = _connect(docs, neighbours, shingler, every_link)

        labelled_classes = classes.join(components, "doc_id", "left").selectExpr(
            "digest", "n_rows", "doc_id AS representative_id", "component_id"
        )
        members = lookup_join(
            doc_digests,
            materialize(labelled_classes),
            "digest",
            how="left",
            count="n_rows",
        )
        members = members.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, representative_id, doc_id) AS component_id",
            "coalesce(representative_id, doc_id) AS representative_id",
        )
        return NearDuplicates(
            keep(members), keep(links.dropDuplicates(["doc_id", "other_id"]))
        )


def count_links(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return :func:`find_near_duplicates` members with ``n_links``, the count of other similar rows.

    Exact duplicates and repeated rows are counted without being expanded into pairs. Rows with a
    null id or no words have no links. Different shingle sets with the same representative id count
    as duplicates.
    """
    with temporary_tables(docs.sparkSession) as keep:
        members, links = find_near_duplicates(
            docs, threshold, shingle_words, every_link=True
        )
        class_sizes = materialize(
            members.filter("n_shingles > 0").groupBy("representative_id").count()
        )
        directed_links = links.selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id)"
        )
        linked_sizes = lookup_join(
            directed_links.toDF("own_id", "representative_id"),
            class_sizes,
            "representative_id",
        )
        link_counts = materialize(
            class_sizes.withColumn("count", col("count") - 1)
            .union(linked_sizes.select("own_id", "count"))
            .groupBy("representative_id")
            .agg(F.sum("count").alias("n_links"))
        )
        members_with_counts = lookup_join(
            members, link_counts, "representative_id", how="left"
        )
        n_links = expr("if(n_shingles > 0, coalesce(n_links, 0), 0)")
        return keep(
            members_with_counts.select(*members.columns, n_links.alias("n_links"))
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    The remaining rows are deduplicated on id and text. Rows with a null id or no words are kept.
    """
    members = find_near_duplicates(docs, threshold, shingle_words).members
    ids = members.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy("doc_id")
    ids = ids.agg(
        expr("min(component_id) < doc_id AS goes"), expr("count(*) > 1 AS repeats")
    )
    unique_docs = filter_by_ids(docs, ids.filter("goes OR repeats"), "left_anti")
    repeated_ids = ids.filter("repeats AND NOT goes")
    if not repeated_ids.count():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def _neighbourhoods(
    docs: DataFrame, classes: DataFrame, shingler: Shingler
) -> DataFrame:
    """Return ``host``, ``doc_id``, ``n_shingles``, ``n_cells`` and ``first_id`` for each member."""
    n_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    shared_signatures = materialize(
        find_shared_keys(docs, shingler.signatures, n_shingles)
    )
    buckets = shared_signatures.groupBy("key").agg(
        count("*").alias("n"), F.min("doc_id").alias("host")
    )
    # The rarest signature shared by two similar sets is never pruned from either of them.
    rank = dense_rank().over(
        Window.partitionBy("doc_id", "band").orderBy(desc("n"), "key")
    )
    min_shared = get(
        collection_literal(shingler.scheme.min_shared, "array<long>"), "band"
    )
    shingle_counts = classes.groupBy("doc_id").agg(
        F.min("n_shingles").alias("n_shingles")
    )
    members = materialize(
        lookup_join(shared_signatures, materialize(buckets), "key", count="n")
        .repartition("doc_id")
        .withColumn("band", col("key").bitwiseAND(BAND_MASK).cast("int"))
        .withColumn("rank", rank)
        .filter(col("rank") >= min_shared)
        .select("host", "doc_id")
        .distinct()
        .join(shingle_counts, "doc_id")
    )
    members = _merge_overlapping(members)
    host_stats = members.groupBy("host").agg(
        count("*").alias("n"),
        F.min("doc_id").alias("first_id"),
        _required_cell_count().alias("n_cells"),
    )
    return lookup_join(members, host_stats.filter("n > 1"), "host", count="n").drop("n")


def _merge_overlapping(members: DataFrame) -> DataFrame:
    """Merge neighbourhoods dominated by templated documents when that reduces candidate pairs.

    Each is merged into the largest neighbourhood of any of its templated members. Merging never
    separates a candidate pair.
    """
    neighbourhood_counts = members.groupBy("doc_id").count()
    templated_ids = materialize(
        neighbourhood_counts.filter(col("count") > FEW_NEIGHBOURHOODS).select("doc_id")
    )
    if templated_ids.isEmpty():
        return members
    host_sizes = members.groupBy("host").agg(expr("count(*) AS n"))
    templated_members = materialize(
        lookup_join(
            members.join(templated_ids, "doc_id"), host_sizes, "host", count="n"
        )
    )
    largest_hosts = templated_members.groupBy("doc_id").agg(
        expr("max(struct(n, host)) AS home")
    )
    merges = materialize(
        templated_members.join(largest_hosts, "doc_id")
        .groupBy("host", "n")
        .agg(expr("max(home).host AS home"), expr("count(*) AS n_busy"))
        .filter("2 * n_busy > n AND n_busy > 1")
    )
    unmerged_costs = merges.groupBy("home").agg(expr("sum(double(n) * n) AS n_pairs"))
    merged_groups = lookup_join(members, merges, "host", count="n").groupBy("home")
    targets = merged_groups.agg(expr("double(count(DISTINCT doc_id)) AS size")).join(
        unmerged_costs, "home"
    )
    if (
        targets := materialize(
            targets.filter("2 * size * size <= n_pairs").select("home")
        )
    ).isEmpty():
        return members
    merges = materialize(lookup_join(merges, targets, "home"))
    reassigned = lookup_join(members, merges, "host", how="left", count="n")
    return materialize(
        reassigned.selectExpr("nvl(home, host) host", "doc_id", "n_shingles").distinct()
    )


def _connect(
    docs: DataFrame, neighbours: DataFrame, shingler: Shingler, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links between representatives and their connected components."""
    # Replicate the first member to every cell, which usually connects the cells in one pass.
    cells = when(expr("doc_id = first_id"), expr("sequence(0L, n_cells - 1)"))
    cells = cells.otherwise(array(_hash_to_cell("n_cells")))
    assignments = neighbours.select(
        "host",
        explode(cells).alias("cell"),
        "doc_id",
        col("doc_id").alias("component_id"),
    )
    links = _verify(docs, assignments, shingler, every_link)
    components = connected_components(links.drop("jaccard"))

    known_components = components.limit(0) if every_link else components
    unresolved = _filter_unresolved(
        _with_components(neighbours.filter("n_cells > 1"), known_components)
    )
    if unresolved.isEmpty():
        return links, components
    texts = materialize(filter_by_ids(docs, unresolved))

    def add_links(seats: DataFrame) -> None:
        nonlocal links, components
        if (seats := materialize(seats)).isEmpty():
            return
        if not (new_links := _verify(texts, seats, shingler, every_link)).isEmpty():
            links = links.union(new_links)
            components = connected_components(
                components.union(new_links.drop("jaccard"))
            )

    unresolved, assignments = _split_outliers(texts, unresolved, shingler)
    add_links(assignments)
    unresolved, fan_out, sketches = _filter_unresolved(unresolved), REACH, None
    while not unresolved.isEmpty():
        sketches = sketches or _compute_sketches(
            filter_by_ids(texts, unresolved), shingler
        )
        is_exhaustive = lit(every_link) | expr(
            f"n_mixed = 1 OR n_cells <= {REACH * fan_out}"
        )
        first_paired_cell = when(is_exhaustive, 0).otherwise(col("n_cells") - fan_out)
        members = _assign_cells(unresolved).withColumn("first_met", first_paired_cell)
        add_links(_prefilter_candidates(sketches, _paired_cells(members), shingler))
        unresolved = _filter_unresolved(
            _with_components(members.filter("first_met > 0"), components)
        )
        fan_out *= REACH
    return links, components


def _verify(
    docs: DataFrame, seats: DataFrame, shingler: Shingler, every_link: bool
) -> DataFrame:
    def find_cell_links(cell: pa.Table) -> pa.Table:
        return shingler.link(cell.sort_by("doc_id"), every_link)

    cells = filter_by_ids(docs, seats).join(seats.hint("shuffle_hash"), "doc_id")
    schema = "doc_id long, other_id long, jaccard double"
    return materialize(cells.groupBy(*_CELL_KEY).applyInArrow(find_cell_links, schema))


def _compute_sketches(docs: DataFrame, shingler: Shingler) -> DataFrame:
    sketch_struct = apply_text_udf(
        "text", shingler.sketches, "n_shingles long, sketch binary"
    )
    return materialize(with_struct_fields(docs, sketch_struct).drop("text"))


def _prefilter_candidates(
    sketches: DataFrame, seats: DataFrame, shingler: Shingler
) -> DataFrame:
    """Keep the cell assignments whose sketches allow a link. There are no false negatives."""

    def filter_cell(cell: pa.Table) -> pa.Table:
        return cell.filter(shingler.screen(cell)).drop_columns(
            ["own", "n_shingles", "sketch"]
        )

    # Assignments are small but expensive to process, so data size must not set the task count.
    cells = seats.join(sketches, "doc_id").repartition(
        get_default_task_count(seats.sparkSession), *_CELL_KEY
    )
    schema = "host long, cell long, doc_id long, component_id long"
    return cells.groupBy(*_CELL_KEY).applyInArrow(filter_cell, schema)


def _split_outliers(
    texts: DataFrame, unresolved: DataFrame, shingler: Shingler
) -> tuple[DataFrame, DataFrame]:
    """Return members that could link on common shingles alone, and cell assignments for the rest."""
    distinct_members = unresolved.drop("host").distinct()
    n_shingles = distinct_members.agg(F.sum("n_shingles")).first()[0]
    rare_shingles = materialize(
        find_rare_keys(texts, shingler.shingles, n_shingles, RARE_HOLDERS)
    )
    rare_shingles = rare_shingles.withColumn("doc_id", explode("holders"))
    rare_counts = rare_shingles.groupBy("doc_id").agg(F.sum("n_keys").alias("n_rare"))
    # If an id has several texts, its count cannot be attributed to any one of them.
    rare_counts = rare_counts.join(
        texts.groupBy("doc_id").count().filter("count = 1"), "doc_id"
    )
    host_stats = unresolved.groupBy("host").agg(
        count("*").alias("n"), F.min("n_shingles").alias("least")
    )
    members = lookup_join(unresolved, host_stats, "host", count="n").join(
        rare_counts, "doc_id", "left"
    )
    members = materialize(
        members.selectExpr("*", "n_shingles - coalesce(n_rare, 0) AS n_common")
    )

    def could_link(overlap: Column) -> Column:
        """Check the best case: the smallest match with this overlap and ``least`` or more shingles."""
        total_size = col("n_shingles") + greatest("least", overlap)
        return shingler.scheme.is_similar(overlap, total_size)

    is_inlier = could_link(col("n_common"))
    outliers = (
        members.filter(~is_inlier)
        .select(*distinct_members.columns, "n_common")
        .distinct()
    )
    candidates = distinct_members.selectExpr(
        "doc_id AS other_id", "n_shingles AS least", "struct(*) AS other"
    )
    pairs = (
        rare_shingles.filter("size(holders) > 1")
        .join(outliers, "doc_id")
        .withColumn("other_id", explode("holders"))
        .groupBy(*outliers.columns, "other_id")
        .agg(F.sum("n_keys").alias("n_keys"))
        .join(candidates, "other_id")
        .filter("component_id != other.component_id")
        .filter(could_link(expr("n_common + n_keys")))
        .select(
            sort_array(array(struct(*distinct_members.columns), "other")).alias("pair")
        )
    )
    return members.filter(is_inlier).select(unresolved.columns), _assign_pairs_to_cells(
        pairs
    )


def _assign_pairs_to_cells(pairs: DataFrame) -> DataFrame:
    """Hash-partition pairs into cells, assigning both members of a ``pair`` to the same cell."""
    endpoints = materialize(pairs.selectExpr("xxhash64(pair) AS draw", "inline(pair)"))
    cell = pmod(
        "draw", lit(endpoints.agg(_required_cell_count()).first()[0] or 1)
    ).alias("cell")
    return endpoints.select(
        lit(0).alias("host"), cell, "doc_id", "component_id"
    ).distinct()


def _required_cell_count(among: str = "true") -> Column:
    """Count the cells needed for the rows matching ``among``. Any two documents fit in one cell."""
    load = f"least(greatest(n_shingles / {CELL_SHINGLES}, 1 / {CELL_DOCUMENTS}), 0.5)"
    return expr(f"ceil(sum(if({among}, {load}, 0)))").cast("long")


def _hash_to_cell(n_cells: str) -> Column:
    return expr(f"pmod(xxhash64(host, doc_id), {n_cells})")


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    members = members.select("host", "doc_id", "n_shingles").join(
        components, "doc_id", "left"
    )
    return members.withColumn("component_id", coalesce("component_id", "doc_id"))


def _filter_unresolved(neighbours: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that contain more than one component."""
    neighbours = materialize(neighbours)
    if neighbours.isEmpty():
        return neighbours
    host_stats = neighbours.groupBy("host").agg(
        count("*").alias("n"), expr("min(component_id) < max(component_id) AS is_split")
    )
    unresolved = lookup_join(
        neighbours, host_stats.filter("is_split"), "host", count="n"
    )
    return materialize(unresolved.select(neighbours.columns))


def _assign_cells(unresolved: DataFrame) -> DataFrame:
    """Add each member's cell (``own``) and its neighbourhood's ``n_mixed`` and ``n_cells``.

    A neighbourhood's largest component gets dedicated cells, numbered after the mixed cells.
    """
    component_sizes = unresolved.groupBy("host", "component_id").count()
    largest_components = component_sizes.groupBy("host").agg(
        F.sum("count").alias("n"),
        expr("max(struct(count, component_id)).component_id AS largest"),
    )
    members = materialize(
        lookup_join(unresolved, largest_components, "host", count="n")
    )
    cell_counts = members.groupBy("host").agg(
        count("*").alias("n_members"),
        _required_cell_count("component_id != largest").alias("n_mixed"),
        _required_cell_count("component_id = largest").alias("n_pure"),
    )
    is_mixed = expr("component_id != largest")
    cell = when(is_mixed, _hash_to_cell("n_mixed")).otherwise(
        col("n_mixed") + _hash_to_cell("n_pure")
    )
    members = lookup_join(members, cell_counts, "host", count="n_members")
    return materialize(
        members.withColumns({"own": cell, "n_cells": expr("n_mixed + n_pure")})
    )


def _paired_cells(members: DataFrame) -> DataFrame:
    """Return assignments that pair each mixed cell with every cell from ``first_met`` onwards."""
    start = expr("if(own >= first_met, 0, first_met)")
    stop = expr("if(own < n_mixed, n_cells, n_mixed)")
    return (
        members.filter(start < stop)
        .withColumn("met", explode(sequence(start, stop - 1)))
        .withColumn("cell", expr("least(own, met) * n_cells + greatest(own, met)"))
        .select(*_CELL_KEY, "own", "doc_id", "component_id")
    )
