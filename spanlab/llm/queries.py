"""Queries that run each operator with default settings on a full table in a dataset directory."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, translate, when

from spanlab.execution import new_scratch_path
from spanlab.llm.decontamination import find_contamination, split_items
from spanlab.llm.divergence import audit_sources
from spanlab.llm.exact_dedup import find_exact_duplicates
from spanlab.llm.html_text import extract_main_text
from spanlab.llm.jaccard_join import find_near_duplicates
from spanlab.llm.language_id import fit_language_identifier, with_language
from spanlab.llm.language_model import score_documents
from spanlab.llm.merkle import (
    LEAF_COLUMNS,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
)
from spanlab.llm.mixing import plan_mix
from spanlab.llm.packing import pack_documents
from spanlab.llm.quality import fit_quality_model, with_quality
from spanlab.llm.sharding import assign_shards
from spanlab.llm.warc import read_archives, write_archives

GOOD_QUALITY_THRESHOLD = 0.3


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string; false for a null id."""
    return expr(f"crc32(binary(string(doc_id))) % {n_folds} <=> {fold}")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = extract_main_text(read(spark, sf_dir, "pages"))
    return pages.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_blocks"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on an 80% split."""
    scores = score_documents(read(spark, sf_dir, "documents"), training=~in_fold(1, 5))
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scores.selectExpr(
        "doc_id", "NOT training AS held_out", *count_cols, "base_score", "score"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one to keep in each group."""
    return find_exact_duplicates(read(spark, sf_dir, "documents")).drop("n_chunks")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    members = find_near_duplicates(read(spark, sf_dir, "documents")).members
    return members.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(other_id) AS component_id
FROM reached GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels from an 80% split."""
    docs = read(spark, sf_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality_model(docs, read(spark, sf_dir, "labels").filter(~held_out))
    predicted = (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = with_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards balanced by bytes, co-locating identical texts."""
    docs = read(spark, sf_dir, "documents").selectExpr(
        "doc_id", "text", "crc32(binary(coalesce(text, ''))) AS text_crc32"
    )
    assignment_cols = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return assign_shards(docs).selectExpr(
        "doc_id", "size", "text_crc32", *assignment_cols
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    folder = new_scratch_path(spark, "archives")
    write_archives(read(spark, sf_dir, "pages"), folder)
    digest = "coalesce(sha2(payload, 256), payload_digest) AS payload_digest"
    records = read_archives(spark, folder)
    return records.selectExpr(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           if(strlen(html) >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL)
               AS refers_to
    FROM pages
)
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5x the corpus size."""
    mix_plan = plan_mix(read(spark, sf_dir, "documents"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def identified_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read(spark, sf_dir, "documents")
    held_out = in_fold(1, 3)
    identified = with_language(docs, fit_language_identifier(docs.filter(~held_out)))
    return identified.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their coverage."""
    items = split_items(read(spark, sf_dir, "benchmark"))
    results = find_contamination(read(spark, sf_dir, "documents"), items)
    return results.selectExpr(
        "doc_id", "contaminated", "bigint(size(leaks)) AS n_leaks", "leaks"
    )


def source_divergences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute term divergence between sources and each source's 200 most distinctive terms."""
    return audit_sources(read(spark, sf_dir, "documents"))


SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, 1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER same AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
    WINDOW same AS (PARTITION BY lang)
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, q, count(doc) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM counts
), pair_sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN pair_sums USING (lang, source, item) WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(read(spark, sf_dir, "documents"))
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def verified_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify each document's Merkle proof, lowercasing 20% of the texts to simulate tampering."""
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    claimed_text = when(in_fold(0, 5), lowercased).otherwise(col("text"))
    claimed_leaf = leaf_digest(
        [claimed_text if name == "text" else name for name in LEAF_COLUMNS]
    )
    manifest = build_manifest(
        read(spark, sf_dir, "documents"), carry={"claim": claimed_leaf}
    )
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest().alias("proof_sha256"),
        compute_root_from_proof("claim").alias("folded_root"),
    ).withColumn("verified", expr("folded_root = root"))
